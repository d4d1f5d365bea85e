"""Data quality checks for the training log and the fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    to_date,
    when,
)

from offerpath.functions.numbers import finite_or_null, sum_or_zero
from offerpath.operators.joins import lookup
from offerpath.operators.transactions import PURCHASE_TYPE, drop_reason


def dropped_lines(log: DataFrame) -> DataFrame:
    """Return the lines excluded from training, each with its ``reason``."""
    return log.withColumn("reason", drop_reason()).where(col("reason").isNotNull())


def daily_log_quality(log: DataFrame) -> DataFrame:
    """Count the kept, dropped, duplicate, late and unattributed lines per delivery day."""
    metrics = {
        "n_lines": col("copies"),
        "n_null_item": when(drop_reason() == "null_item", col("copies")),
        "n_service": when(drop_reason() == "service", col("copies")),
        "n_other_type": when(drop_reason() == "other_type", col("copies")),
        "n_kept": when(drop_reason().isNull(), col("copies")),
        "n_repeats": col("copies") - 1,
        "n_late": when(to_date("ts") < col("delivered_on"), col("copies")),
        "n_no_transaction": when(col("transactid").isNull(), col("copies")),
    }
    distinct_lines = log.groupBy(*log.columns).agg(count("*").alias("copies"))
    return distinct_lines.groupBy("delivered_on").agg(
        *(sum_or_zero(expr).alias(name) for name, expr in metrics.items())
    )


def find_model_problems(model: DataFrame, assortment: DataFrame) -> DataFrame:
    """Return one row per model pair and detected ``problem``. Valid pairs produce no rows."""
    finite_value = finite_or_null(col("value"))
    pairs = model.groupBy("premise", "conclusion").agg(
        count("*").alias("n_rows"),
        count(finite_value).alias("n_finite"),
        (F.min(finite_value) < F.max(finite_value)).alias("values_differ"),
    )
    availability = assortment.select(
        "itemid", col("on_offer").eqNullSafe(True).alias("offered")
    )
    premises = model.select(
        col("premise").alias("itemid"), lit(True).alias("continues")
    )
    items = availability.join(premises.distinct(), "itemid", "full")
    enriched = lookup(pairs, items, [("conclusion", "itemid")])
    checks = {
        "repeated": col("n_rows") > 1,
        "conflicting": col("values_differ"),
        "not_finite": col("n_finite") < col("n_rows"),
        "self_offer": col("premise") == col("conclusion"),
        "unknown_item": col("offered").isNull(),
        "not_on_offer": ~col("offered"),
        "dead_end": col("continues").isNull(),
    }
    problems = array(*(when(condition, name) for name, condition in checks.items()))
    return enriched.select(
        "premise", "conclusion", explode(problems).alias("problem")
    ).where(col("problem").isNotNull())


def item_activity(log: DataFrame) -> DataFrame:
    """Return per-item control totals for reconciling two copies of a log."""
    return log.groupBy("itemid").agg(
        count("*").alias("n_lines"),
        count_if(col("transtype") == PURCHASE_TYPE).alias("n_purchases"),
        count_distinct("transactid").alias("n_transactions"),
        F.max("ts").alias("last_ts"),
    )
