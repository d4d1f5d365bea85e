"""Range-partition skewed groups into blocks that can be sorted in parallel.

A window sends each group to one task, and a never-closed transaction may hold a third of the log.
A small sample is used to detect skewed groups and pick evenly spaced rows of each as split points.
A row's block index is the number of its group's split points at or before it. Split points only
affect load balancing: results are exact regardless of which rows are sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from offerpath.operators.joins import lookup
from offerpath.workspace import materialise

BLOCK = "_block"
BORROWED = "_borrowed"

# Session config: minimum rows per block. Groups below twice this size are not split.
BLOCK_ROWS_SETTING = "spark.offerpath.blockRows"
_DEFAULT_BLOCK_ROWS = 50_000

# Session config: input up to this size fits in a single task, so sampling is skipped.
SMALL_INPUT_SETTING = "spark.offerpath.smallInputBytes"
_DEFAULT_SMALL_INPUT = 4 * 2**20

# Maximum number of split points across all groups. This bounds every broadcast in this module
# and in `ordering`; larger inputs get larger blocks instead.
MAX_CUTS = 65_535

_SAMPLES_PER_BLOCK = 16
_SAMPLE_SEED = 20_250_106


@dataclass(frozen=True)
class SplitPoints:
    """Split points for skewed groups.

    ``table`` has one row per skewed group: its keys and ``_cuts``, a sorted array of sort keys.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_group: int

    def whole_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are not split."""
        joined = lookup(df, broadcast(self.table), self.keys)
        return joined.where(col("_cuts").isNull()).drop("_cuts")

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are split, each with its `BLOCK` index."""
        return self._locate(df, "inner").drop("_cuts")

    def assign_overlapping_blocks(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK` and append the next block's first row to each block, flagged `BORROWED`.

        ``df`` must contain only the key and order columns. Rows equal to a split point are
        deduplicated, so a heavily repeated row cannot skew its block.
        """
        is_split_point = get("_cuts", col(BLOCK) - 1).eqNullSafe(struct(*self.order))
        # Drop rows by exploding null. A filter would be pushed down below the binary search
        # projections, inlining all of them into its predicate.
        interior_rows = self._locate(df, "left").select(
            *self.keys,
            *self.order,
            explode(when(~is_split_point, array(BLOCK))).alias(BLOCK),
            lit(False).alias(BORROWED),
        )
        boundary_rows = (
            self.table.select(*self.keys, posexplode("_cuts").alias("_index", "_cut"))
            .withColumn(BORROWED, explode(array(lit(True), lit(False))))
            .withColumn(BLOCK, col("_index") + (~col(BORROWED)).cast("int"))
            .select(*self.keys, "_cut.*", BLOCK, BORROWED)
        )
        return interior_rows.unionByName(boundary_rows)

    def _locate(self, df: DataFrame, how: str) -> DataFrame:
        """Assign `BLOCK` by binary search over the group's split points, one projection per bit.

        Whole-stage codegen fuses the projections with the join, so all rows share their group's
        split point array. A higher-order function would bypass codegen and copy it for every row.
        """
        sort_key = struct(*self.order)
        joined = lookup(df, broadcast(self.table), self.keys, how).withColumn(
            BLOCK, lit(0)
        )
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate = col(BLOCK) + (1 << bit)
            can_advance = get("_cuts", candidate - 1) <= sort_key
            joined = joined.withColumn(
                BLOCK, when(can_advance, candidate).otherwise(col(BLOCK))
            )
        return joined


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def _is_small(df: DataFrame) -> bool:
    """Check whether ``df`` fits in one task, using the size estimate Spark uses for broadcasts."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_int_conf(
        df, SMALL_INPUT_SETTING, _DEFAULT_SMALL_INPUT
    )


def _sample(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a small sample and its *stride*, the number of sampled rows per block."""
    block_rows = _get_int_conf(df, BLOCK_ROWS_SETTING, _DEFAULT_BLOCK_ROWS)
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    return df.sample(stride / block_rows, _SAMPLE_SEED), stride


def _find_skewed_groups(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    sizes = sample.groupBy(*keys).agg(count("*").alias("_sampled"))
    return sizes.where(col("_sampled") >= 2 * stride)


def has_skewed_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any key has too many rows for a single task."""
    if _is_small(df):
        return False
    sample, stride = _sample(df.select(*keys))
    return not _find_skewed_groups(sample, keys, stride).isEmpty()


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Choose split points for skewed groups in one scan of ``df``; return None if none is skewed."""
    if _is_small(df):
        return None
    sample, stride = _sample(df.select(*keys, *order))
    sample.persist()
    try:
        skewed_groups = _find_skewed_groups(sample, keys, stride)
        n_sampled = skewed_groups.agg(F.sum("_sampled")).first()[0]
        if not n_sampled:
            return None
        # Aim slightly below the limit to leave headroom for sampling variance.
        fraction = min(1.0, 0.9 * MAX_CUTS * stride / n_sampled)
        table = (
            lookup(sample, skewed_groups, keys, "left_semi")
            .sample(fraction, _SAMPLE_SEED // 2)
            .withColumn(
                "_position",
                row_number().over(Window.partitionBy(*keys).orderBy(*order)),
            )
            .where(col("_position") % stride == 0)
            .limit(MAX_CUTS)
            .groupBy(*keys)
            .agg(sort_array(collect_set(struct(*order))).alias("_cuts"))
        )
        return SplitPoints(
            materialise(table), keys, order, min(MAX_CUTS, n_sampled // stride)
        )
    finally:
        sample.unpersist()
