"""Find signatures within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

Each signature is split into chunks. Two signatures that differ in more than ``chunk_errors``
symbols of every chunk are further apart than `MultiIndex.max_distance`. By the pigeonhole
principle, every closer pair has a chunk that matches once the right ``chunk_errors`` symbols are
omitted. Each choice of omitted symbols yields a key, so every such pair shares at least one bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from offerpath.checks import InputError
from offerpath.llm.components import connected_components, build_star_edges
from offerpath.llm.frames import shuffle_lookup, get_shuffle_partitions, store
from offerpath.llm.tiles import (
    block_count,
    map_tiles,
    map_tiles_across_roots,
    random_block,
    iter_tiles,
)
from offerpath.operators.joins import lookup
from offerpath.workspace import release

# Each row of a large bucket is replicated once per block, so larger blocks mean a smaller shuffle.
BLOCK_ROWS = 512

# Number of signatures compared with a block at once. Bounds the size of temporary arrays.
_ROWS_PER_STEP = 64


@dataclass(frozen=True)
class MultiIndex:
    """Hamming index over rows with a unique ``node`` and a ``signature`` of ``symbols`` symbols."""

    symbols: int
    symbol_type: np.dtype
    chunk_symbols: int = 5
    chunk_errors: int = 1
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or self.symbols % self.chunk_symbols
        ):
            raise InputError(
                "Chunks must divide the signature and have more symbols than errors"
            )

    @property
    def chunks(self) -> int:
        return self.symbols // self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def _entries(self, signatures: DataFrame) -> DataFrame:
        """Return one (``node``, ``bucket``) row for each key of each signature."""
        symbol_bytes = self.symbol_type.itemsize
        symbols = [
            substring("chunk", i * symbol_bytes + 1, symbol_bytes)
            for i in range(self.chunk_symbols)
        ]
        subsets = combinations(symbols, self.chunk_symbols - self.chunk_errors)
        keys = array(
            *(xxhash64("chunk_no", lit(i), *subset) for i, subset in enumerate(subsets))
        )
        chunk_bytes = symbol_bytes * self.chunk_symbols
        chunk = substring("signature", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
        return (
            signatures.withColumn("chunk_no", explode(lit(list(range(self.chunks)))))
            .withColumn("chunk", chunk)
            .select("node", explode(keys).alias("bucket"))
        )

    def members(self, signatures: DataFrame) -> DataFrame:
        """Return (``node``, ``bucket``) rows such that nodes sharing a key share a bucket.

        Near-duplicates share most of their keys and would be compared once per key. To avoid that,
        keys with the same *leader* (their node with the smallest hash) are merged into one bucket.
        Two keys are merged with probability equal to the Jaccard similarity of their node sets,
        and a bucket never merges more keys than one signature has.
        """
        entries = self._entries(
            signatures.repartition(get_shuffle_partitions(signatures), "node")
        )
        leaders = store(
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), F.min(xxhash64("node")).alias("leader"))
            .where(col("size") > 1)
            .drop("size")
        )
        with_leaders = shuffle_lookup(entries, leaders, ["bucket"], "inner")
        members = store(
            with_leaders.select("node", col("leader").alias("bucket")).distinct()
        )
        release(leaders)
        return members

    def _signatures_in(self, batch: pa.RecordBatch) -> np.ndarray:
        buffer = b"".join(batch["signature"].to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, self.symbol_type).reshape(-1, self.symbols)

    @staticmethod
    def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        right_symbols = right.T.copy()[:, None, :]
        distances = np.empty(
            (len(left), len(right)), np.min_scalar_type(len(right_symbols))
        )
        for start in range(0, len(left), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            mismatches = left[rows].T.copy()[:, :, None] != right_symbols
            distances[rows] = mismatches.view(np.uint8).sum(
                axis=0, dtype=distances.dtype
            )
        return distances

    def _nearest_in_blocks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        signatures = self._signatures_in(batch)
        nodes = batch["node"].to_numpy()
        neighbours = np.zeros((2, len(nodes)), np.int64)
        distances = np.zeros((2, len(nodes)), np.int32)
        for block, _ in iter_tiles(batch):
            ids = nodes[block]
            order_masks = np.array([ids[:, None] > ids, ids[:, None] < ids])
            pairwise = self._distances(signatures[block], signatures[block]).astype(
                np.int32
            )
            masked = np.where(order_masks, pairwise, self.symbols)
            neighbours[:, block], distances[:, block] = ids[
                masked.argmin(2)
            ], masked.min(2)
        is_near = distances <= self.max_distance
        matched_nodes = nodes[is_near.nonzero()[1]]
        yield {
            "node": matched_nodes,
            "partner": neighbours[is_near],
            "distance": distances[is_near],
        }

    def nearest_pairs(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return candidate pairs of each node and its nearest lower-id and higher-id neighbours.

        Only blocks are searched, not whole buckets, so the cost is linear in bucket size.
        """
        block = random_block(block_count("size", self.block_rows))
        bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
        with_sizes = lookup(members, bucket_sizes, ["bucket"])
        with_blocks = lookup(with_sizes, signatures, ["node"]).withColumn(
            "block", block
        )
        schema = "node long, partner long, distance int"
        candidates = map_tiles(
            with_blocks, array("block"), self._nearest_in_blocks, schema
        )
        nearest = candidates.groupBy("node", col("partner") < col("node")).agg(
            F.min(struct("distance", "partner"))["partner"].alias("partner")
        )
        edge_cols = ("node", "partner")
        return (
            nearest.select(greatest(*edge_cols), least(*edge_cols))
            .toDF(*edge_cols)
            .distinct()
        )

    def near_rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each tile's row index pairs that are within `max_distance` and differ in root."""
        signatures = self._signatures_in(batch)
        roots = batch["root"].to_numpy()
        pairs = [np.empty((2, 0), np.int32)]
        for left, right in iter_tiles(batch):
            is_near = (
                self._distances(signatures[left], signatures[right])
                <= self.max_distance
            )
            left_idx, right_idx = np.nonzero(
                is_near & (roots[left, None] != roots[right])
            )
            pairs.append(
                np.array([left_idx + left.start, right_idx + right.start], np.int32)
            )
        pairs = np.concatenate(pairs, axis=1)
        return pairs[:, pairs[0] < pairs[1]]

    def _connect_in_tiles(self, batch: pa.RecordBatch) -> Iterator[dict]:
        row_pairs = np.array(build_star_edges(*self.near_rows(batch)))
        yield dict(
            zip(
                ("node", "partner"),
                build_star_edges(*batch["node"].to_numpy()[row_pairs]),
            )
        )

    def neighbourhoods(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        """Assign each ``node`` at most one new bucket, covering all near pairs of different roots.

        Each tile emits only enough edges to preserve connectivity, so its output is linear in its
        row count even if every pair matches.
        """
        weighted = members.withColumn("weight", lit(1))
        edges = map_tiles_across_roots(
            weighted, signatures, self.block_rows, self._connect_in_tiles
        )
        components = connected_components(store(edges))
        nodes = explode(array("node", "root")).alias("node")
        return components.select(nodes, col("root").alias("bucket")).distinct()
