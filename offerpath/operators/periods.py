"""Transition counts over rolling multi-week periods, without sorting the log once per period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    lit,
    struct,
    when,
)

from offerpath.functions.clock import week_start
from offerpath.operators.ordering import with_successor
from offerpath.operators.transitions import PAIR
from offerpath.workspace import materialise, replace_materialised

_LINE_COLUMNS = ("seq", "itemid", "week")


def _period_starts(weeks: int) -> Column:
    """Return the start dates of the periods containing ``week``, latest first."""
    return array(*(date_sub("week", 7 * offset) for offset in range(weeks)))


def _explode_periods(df: DataFrame, weeks: int) -> DataFrame:
    """Explode each row into one per period containing its ``week``, adding ``period_start``."""
    return df.withColumn("period_start", explode(_period_starts(weeks)))


def _pairs_between_runs(week_changes: DataFrame, weeks: int) -> DataFrame:
    """Pair each run's last item with the first item of the next run in the same period."""
    bounds = week_changes.selectExpr("transactid", "before.*", "true AS is_last").union(
        week_changes.selectExpr("transactid", "after.*", "false")
    )
    keys = ["period_start", "transactid"]
    order = [*_LINE_COLUMNS, "is_last"]
    paired = with_successor(
        _explode_periods(bounds, weeks), keys, order, "itemid", "consequent"
    )
    return paired.where("is_last").selectExpr(
        "period_start", "itemid AS antecedent", "consequent", "1L AS frequency"
    )


def count_rolling_moves(
    lines: DataFrame, weeks: int, date_col: str = "delivered_on"
) -> DataFrame:
    """Count transitions per rolling period of ``weeks`` weeks, each starting on a Monday.

    Results match filtering the log to each period before counting. Transactions are split into
    runs of consecutive lines from the same week. Transitions within a run are counted once, and
    the counts are replicated to every period containing that week. Which runs are adjacent depends
    on the period, so only run boundaries are paired per period.
    """
    dated = lines.withColumn("week", week_start(col(date_col)))
    paired = with_successor(
        dated, ["transactid"], _LINE_COLUMNS, struct(*_LINE_COLUMNS), "after"
    )
    week_change = struct("transactid", struct(*_LINE_COLUMNS).alias("before"), "after")
    crosses_week = col("after.week") != col("week")
    weekly = materialise(
        paired.where(crosses_week | (col("after.itemid") != col("itemid")))
        .groupBy(
            "week",
            col("itemid").alias("antecedent"),
            col("after.itemid").alias("consequent"),
            when(crosses_week, week_change).alias("change"),
        )
        .agg(count("*").alias("frequency"))
    )
    within_run = weekly.where("change IS NULL").select(
        *PAIR, "frequency", "week", lit(weeks)
    )
    cross_run = _pairs_between_runs(
        weekly.where("change IS NOT NULL").select("change.*"), weeks
    )
    period_starts = F.slice(_period_starts(weeks), 1, col("periods"))
    # Explode the counts into periods only after the shuffle. Storing a pair's periods contiguously
    # also improves compression in downstream shuffles.
    counts = (
        within_run.union(cross_run.select(*PAIR, "frequency", "period_start", lit(1)))
        .toDF(*PAIR, "frequency", "week", "periods")
        .where(col("antecedent") != col("consequent"))
        .repartitionByRange(*PAIR)
        .withColumn("period_start", explode(period_starts))
        .groupBy("period_start", *PAIR)
        .agg(F.sum("frequency").alias("frequency"))
        .sortWithinPartitions(*PAIR, "period_start")
    )
    return replace_materialised(weekly, counts)
