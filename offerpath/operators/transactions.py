"""Prepare a transaction log for training.

A log has one row per line: ``transactid``, ``itemid``, ``transtype`` and a position ``seq``.
Lines with a null transaction ID are treated as a single transaction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DataType, StringType

from offerpath.checks import require_columns
from offerpath.functions.draws import coin
from offerpath.operators.ordering import OrderedGroups
from offerpath.workspace import materialise

# POS conventions: the ID prefix of service lines (deposits, coupons) and the purchase type code.
SERVICE_PREFIX = "__"
PURCHASE_TYPE = "-1"

LOG_COLUMNS = {"transactid": DataType, "itemid": StringType, "transtype": StringType}


def is_purchase(
    service_prefix: str = SERVICE_PREFIX, purchase_type: str = PURCHASE_TYPE
) -> Column:
    """Check whether a line is a purchase of a non-service item."""
    return (col("transtype") == purchase_type) & ~col("itemid").startswith(
        service_prefix
    )


def filter_purchases(
    log: DataFrame,
    service_prefix: str = SERVICE_PREFIX,
    purchase_type: str = PURCHASE_TYPE,
) -> DataFrame:
    """Filter to non-service purchases, keeping all columns. The type is compared as a string."""
    require_columns(log.schema, LOG_COLUMNS, "the log")
    return log.where(is_purchase(service_prefix, purchase_type))


def drop_reason(
    service_prefix: str = SERVICE_PREFIX, purchase_type: str = PURCHASE_TYPE
) -> Column:
    """Return the first reason `filter_purchases` drops a line, or null if the line is kept."""
    return (
        when(col("itemid").isNull(), "null_item")
        .when(col("itemid").startswith(service_prefix), "service")
        .when(~col("transtype").eqNullSafe(purchase_type), "other_type")
    )


def with_row_sequence(log: DataFrame) -> DataFrame:
    """Add a ``seq`` column based on the current row order, for logs without line positions."""
    return materialise(log.withColumn("seq", monotonically_increasing_id()))


def sample_transactions(log: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of whole transactions, deterministically by seed and transaction ID."""
    return log.where(coin(share, seed, "sample", "transactid"))


def split_into_visits(lines: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessionise transactions at gaps longer than ``idle_minutes``. Drop lines with null ``ts``.

    Adds ``visit_no`` (1-based, in time order), ``line_no`` (position in the transaction, in the
    same order) and ``is_move`` (true if the item differs from the previous one in the visit).
    """
    time_gap = col("ts") - col("previous_ts")
    is_visit_start = coalesce(
        time_gap > make_dt_interval(mins=lit(idle_minutes)), lit(True)
    )
    timestamped_lines = lines.where(col("ts").isNotNull())
    return (
        OrderedGroups.of(timestamped_lines, ["transactid"], ["ts", "seq", "itemid"])
        .with_previous("previous_ts", "ts")
        .with_previous("previous_item", "itemid")
        .with_position("line_no")
        .with_running_total("visit_no", is_visit_start.cast("long"))
        .rows()
        .withColumn(
            "is_move", ~is_visit_start & (col("itemid") != col("previous_item"))
        )
        .drop("previous_ts", "previous_item")
    )


def visits_as_log(visit_lines: DataFrame) -> DataFrame:
    """Convert each visit to a transaction, keeping the original ID in ``source_transactid``."""
    return visit_lines.withColumns(
        {
            "source_transactid": col("transactid"),
            "transactid": concat_ws("/", "transactid", "visit_no"),
            "seq": col("line_no"),
        }
    ).drop("line_no")


def summarise_visits(visit_log: DataFrame) -> DataFrame:
    """Aggregate `visits_as_log` output per visit: time range, counts, and first and last item."""
    return visit_log.groupBy(
        col("source_transactid").alias("transactid"), "visit_no"
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("n_lines"),
        count_if("is_move").alias("n_moves"),
        min_by("itemid", "seq").alias("first_item"),
        max_by("itemid", "seq").alias("last_item"),
    )
