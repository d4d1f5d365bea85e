"""Group near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with a high cosine similarity have a small Euclidean distance. Each hash table buckets
vectors by several random Gaussian projections, so nearby vectors collide often and distant ones
rarely. Candidate pairs that share a bucket are then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    when,
)

from offerpath.checks import InputError
from offerpath.llm.arrays import distinct
from offerpath.llm.components import connected_components, build_star_edges, with_roots
from offerpath.llm.frames import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    shuffle_lookup,
    get_shuffle_partitions,
    store,
)
from offerpath.llm.tasks import Batches, map_batches
from offerpath.llm.tiles import block_count, map_tiles, random_block, iter_tiles
from offerpath.operators.joins import lookup

# Bin width as a multiple of the Euclidean distance at the similarity threshold.
_WIDTH_PER_RADIUS = 3.0

# Expected number of collisions with unrelated vectors, per vector and hash table.
_FALSE_POSITIVES_PER_TABLE = 0.1

# Vectors and projection directions are rounded to multiples of this so their products are exact.
# A vector then gets the same bucket on every machine, regardless of summation order.
_QUANTIZATION_STEP = 2.0**-20

_VECTORS_PER_STEP = 256


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide in one projection."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@dataclass(frozen=True)
class LshTables:
    """``tables`` LSH tables, each with ``directions`` random projections binned by ``width``."""

    tables: int
    directions: int
    width: float
    seed: int = 0

    @classmethod
    def planned(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> Self:
        """Choose enough projections to limit false positives and tables to meet ``miss_rate``."""
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _WIDTH_PER_RADIUS * radius
        reduction_factor = max(num_vectors, 1) / _FALSE_POSITIVES_PER_TABLE
        num_projections = math.ceil(
            -math.log(reduction_factor)
            / math.log(_collision_probability(2**0.5, width))
        )
        table_recall = _collision_probability(radius, width) ** num_projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            num_projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket hash of each unit vector in each table."""
        directions, offsets, weights = _generate_projections(
            self, unit_vectors.shape[1]
        )
        hashes = np.empty((len(unit_vectors), self.tables), np.int64)
        for start in range(0, len(unit_vectors), _VECTORS_PER_STEP):
            rows = slice(start, start + _VECTORS_PER_STEP)
            bins = np.floor(
                _quantize(unit_vectors[rows]) @ directions / self.width + offsets
            )
            odd_bins = 2 * bins.astype(np.int64).reshape(-1, *weights.shape) + 1
            hashes[rows] = np.einsum("vtd,td->vt", odd_bins, weights)
        return hashes


@lru_cache(maxsize=4)
def _generate_projections(
    plan: LshTables, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the projection directions, their random bin offsets and the bucket hash weights."""
    rng = np.random.default_rng([plan.seed, dimensions])
    count = plan.tables * plan.directions
    weights = rng.integers(-(2**63), 2**63, (plan.tables, plan.directions))
    return (
        _quantize(rng.standard_normal((dimensions, count))),
        rng.random(count),
        weights,
    )


def _iter_unit_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and their L2-normalised vectors for each ``embedding`` length in the batch."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in distinct(lengths):
        rows = batch.filter(lengths == length)
        vectors = (
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hash_vectors(plan: LshTables, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for rows, unit_vectors in _iter_unit_vectors(batch):
            buckets = pa.FixedSizeListArray.from_arrays(
                plan.buckets(unit_vectors).ravel(), plan.tables
            )
            yield {"node": rows["node"], "buckets": buckets}


def _find_similar_pairs(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the row indices of the pairs in each tile whose similarity reaches ``min_cosine``."""
    pairs = [np.empty((2, 0), np.int32)]
    for left, right in iter_tiles(rows):
        left_idx, right_idx = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        pairs.append(
            np.array([left_idx + left.start, right_idx + right.start], np.int32)
        )
    pairs = np.concatenate(pairs, axis=1)
    return pairs[:, pairs[0] < pairs[1]]


def _filter_first_collisions(
    pairs: np.ndarray, table_ids: np.ndarray, unit_vectors: np.ndarray, plan: LshTables
) -> np.ndarray:
    """Drop pairs that also collide in an earlier table, so each edge is counted only once."""
    matched_idx = np.flatnonzero(np.bincount(pairs.ravel()))
    buckets = np.zeros((plan.tables, len(unit_vectors)), np.int64)
    buckets[:, matched_idx] = plan.buckets(unit_vectors[matched_idx]).T
    for table_id, hashes in enumerate(buckets):
        already_seen = (hashes[pairs[0]] == hashes[pairs[1]]) & (
            table_id < table_ids[pairs[0]]
        )
        pairs = pairs[:, ~already_seen]
    return pairs


def _find_edges_in_tiles(
    plan: LshTables, min_cosine: float, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield each node's link count in these tiles, and star edges that preserve connectivity."""
    for rows, unit_vectors in _iter_unit_vectors(batch):
        nodes, copies, table_ids = (
            rows[name].to_numpy() for name in ("node", "copies", "table")
        )
        pairs = _filter_first_collisions(
            _find_similar_pairs(rows, unit_vectors, min_cosine),
            table_ids,
            unit_vectors,
            plan,
        )
        link_counts = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()]).astype(
            np.int64
        )
        matched_idx = np.flatnonzero(link_counts)
        yield {"node": nodes[matched_idx], "n_links": link_counts[matched_idx]}
        leaves, roots = build_star_edges(*nodes[pairs])
        yield {"node": leaves, "partner": roots}


def _build_similarity_edges(
    nodes: DataFrame, plan: LshTables, min_cosine: float, block_rows: int
) -> DataFrame:
    vectors = nodes.select("node", "copies", "embedding")
    repartitioned = vectors.repartition(get_shuffle_partitions(nodes), "node")
    hashed = map_batches(
        repartitioned, partial(_hash_vectors, plan), "node long, buckets array<long>"
    )
    entries = hashed.select("node", posexplode("buckets").alias("table", "bucket"))
    shared_buckets = entries.groupBy("bucket").count().where(col("count") > 1)
    block_counts = store(
        shared_buckets.select(
            "bucket", block_count("count", block_rows).alias("blocks")
        )
    )
    members = store(shuffle_lookup(entries, block_counts, ["bucket"], "inner"))
    return map_tiles(
        lookup(members, vectors, ["node"]).withColumn(
            "block", random_block(col("blocks"))
        ),
        sequence(lit(0), col("blocks") - 1),
        partial(_find_edges_in_tiles, plan, min_cosine),
        "node long, n_links long, partner long",
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group rows by linking those whose ``embedding`` cosine similarity reaches ``min_cosine``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows it links to directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Links are verified in double precision, so there are no false positives. A pair exactly at
    the threshold is missed with probability ``miss_rate`` regardless of row count, and more similar
    pairs far less often. Identical vectors are deduplicated before comparison, and large buckets
    are compared in tiles of ``block_rows`` by ``block_rows`` vectors.

    Vectors that are null, empty, all zero or contain a null or non-finite value never match, nor do
    vectors of different lengths. Duplicate rows match each other. Null ids are ignored when picking
    ``component_id``, which is null only if all ids in the component are. Other columns are dropped.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise InputError("min_cosine and miss_rate must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    df = vectors.select("vec_id", when(is_valid, col("embedding")).alias("embedding"))
    df = df.select("*", *fingerprint("embedding"))
    nodes = store(
        df.where(col("embedding").isNotNull())
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    plan = LshTables.planned(nodes.count(), min_cosine, miss_rate, seed)
    edges = store(_build_similarity_edges(nodes, plan, min_cosine, block_rows))

    nodes_with_roots = with_roots(
        nodes, connected_components(edges.select("node", "partner").dropna())
    )
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = lookup(
        lookup(nodes_with_roots, link_counts, ["node"]), component_ids, ["root"]
    ).drop("embedding")
    component_id = coalesce("component_id", "vec_id")
    return lookup(df, results, FINGERPRINT_COLUMNS).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
