"""Rank items within groups by descending score, breaking ties by ascending item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from offerpath.operators.ordering import OrderedGroups


def best_by(score: Column, item: str, *extra_cols: Column | str) -> Column:
    """Aggregate to a struct with the ``item`` and ``extra_cols`` of the group's top-ranked row."""
    return F.min(struct((-score).alias("_negated_score"), item, *extra_cols))


def best_score(struct_col: str) -> Column:
    """Extract the score from a struct produced by `best_by`."""
    return -col(struct_col)["_negated_score"]


def rank_all(df: DataFrame, keys: Sequence[str], score: str, item: str) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Handles groups of any size."""
    sortable = df.withColumn("_negated_score", -col(score))
    ranked = (
        OrderedGroups.of(sortable, keys, ["_negated_score", item])
        .with_position("rank")
        .rows()
    )
    return ranked.withColumn("rank", col("rank").cast("int")).drop("_negated_score")


def rank_top(
    df: DataFrame, keys: Sequence[str], score: str, item: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``."""
    # For k up to this threshold, Spark keeps only k rows per group and task before the shuffle.
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(threshold):
        return rank_all(df, keys, score, item).where(col("rank") <= k)
    window = Window.partitionBy(*keys).orderBy(desc(score), item)
    return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
