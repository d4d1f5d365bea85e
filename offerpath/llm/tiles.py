"""Run pairwise comparisons within hash buckets of any size while keeping task size bounded.

Each bucket is split into blocks, and each pair of blocks forms a *tile* that can run in any task.
A task processes a tile as one matrix operation and emits only the matches, never the candidate
pairs.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offerpath.llm.arrays import distinct, run_starts
from offerpath.llm.tasks import Batches, map_batches
from offerpath.operators.joins import lookup

_TILE_KEY = ("bucket", "low_block", "high_block")


def block_count(num_members: Column | str, rows_per_block: int) -> Column:
    """Return the number of blocks needed for ``num_members`` rows."""
    return ceil(try_divide(num_members, lit(rows_per_block))).cast("int")


def random_block(num_blocks: Column) -> Column:
    """Hash each ``node`` to one of ``num_blocks`` blocks, independently in each ``bucket``."""
    return pmod(xxhash64("bucket", "node"), num_blocks).cast("int")


def map_tiles(
    members_df: DataFrame,
    partner_blocks: Column,
    compare: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, which it can iterate over with `iter_tiles`.

    ``members_df`` must have ``bucket`` and ``block`` columns. Each row is replicated to every tile
    that pairs its block with a block in the ``partner_blocks`` array.
    """
    tiled_df = (
        members_df.withColumn("partner", explode(partner_blocks))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )

    def compare_partition(batches: Batches) -> Iterator[dict]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch)

    return map_batches(tiled_df, compare_partition, schema)


def map_tiles_across_roots(
    members_df: DataFrame,
    payloads_df: DataFrame,
    block_weight: int,
    compare: Callable[[pa.RecordBatch], Iterator[dict]],
) -> DataFrame:
    """Find edges with `map_tiles` when only members with a different ``root`` need comparing.

    Each member has a ``weight`` and is joined to ``payloads_df`` on ``node``. In each bucket, the
    root with the largest total weight gets dedicated blocks that are never compared with each
    other. A very large connected component is therefore only compared with the other members.
    """
    buckets_df = (
        members_df.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "root")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .where(col("total") > col("main.weight"))
        .select(
            "bucket",
            col("main.root").alias("main_root"),
            block_count("main.weight", block_weight).alias("main_blocks"),
            block_count(col("total") - col("main.weight"), block_weight).alias(
                "blocks"
            ),
        )
    )
    is_main = col("root") == col("main_root")
    other_blocks = col("blocks")
    main_blocks = col("main_blocks")
    block = when(is_main, other_blocks + random_block(main_blocks)).otherwise(
        random_block(other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    with_block_df = lookup(members_df, buckets_df, ["bucket"], "inner").withColumn(
        "block", block
    )
    with_payload_df = lookup(with_block_df, payloads_df, ["node"])
    return map_tiles(
        with_payload_df, partner_blocks, compare, "node long, partner long"
    )


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    return distinct(
        np.concatenate([run_starts(batch[key].to_numpy()) for key in _TILE_KEY])
    ).tolist()


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch on tile boundaries, buffering each batch's last tile as it may continue in the next."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_tile_start = _tile_starts(batch)[-1]
        buffered = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from buffered


def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's two blocks. They are equal for a self-comparison."""
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    for start, end in pairwise([*_tile_starts(batch), len(batch)]):
        if low[start] == high[start]:
            yield slice(start, end), slice(start, end)
        elif block[start] != block[end - 1]:
            split_idx = start + int(np.searchsorted(block[start:end], high[start]))
            yield slice(start, split_idx), slice(split_idx, end)
