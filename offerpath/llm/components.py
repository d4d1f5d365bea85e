"""Connected components of a graph given as an edge list of numeric node ids."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from offerpath.llm.frames import store
from offerpath.llm.tasks import Batches, map_batches
from offerpath.operators.joins import lookup
from offerpath.workspace import release

EDGES_PER_BLOCK = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_block(batches: Batches) -> Iterator[dict]:
    if block := list(batches):
        edges = pa.Table.from_batches(block)
        node, root = build_star_edges(edges[0].to_numpy(), edges[1].to_numpy())
        yield {"node": node, "root": root}


def _contract_edges(
    edges: DataFrame, links_per_block: int, seed: int
) -> tuple[DataFrame, int]:
    """Hash-partition edges into blocks and return each block's star edges and the block count."""
    n_blocks = max(1, math.ceil(edges.count() / links_per_block))
    partitioned_df = edges.repartitionById(n_blocks, F.hash(lit(seed), *edges.columns))
    return (
        store(map_batches(partitioned_df, _contract_block, "node long, root long")),
        n_blocks,
    )


def _compress_paths(star_edges: DataFrame) -> DataFrame:
    """Link each node's other roots to its smallest root, and point the node at its grandparent."""
    min_roots = star_edges.groupBy("node").agg(F.min("root").alias("smallest"))
    grandparents = min_roots.withColumnRenamed("smallest", "above")
    edges = lookup(
        lookup(star_edges, min_roots, ["node"]), grandparents, [("root", "node")]
    )
    is_other_root = col("root") != col("smallest")
    return edges.select(
        when(is_other_root, col("root")).otherwise(col("node")).alias("node"),
        when(is_other_root, col("smallest"))
        .otherwise(coalesce("above", "root"))
        .alias("root"),
        (is_other_root | col("above").isNotNull()).alias("moved"),
    )


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null numeric columns. Each iteration contracts every block of
    ``links_per_block`` edges to stars within one task, then merges stars across blocks by pointer
    jumping. No task processes more than one block, regardless of component size.
    """
    compressed_edges = None
    for seed in count():
        star_edges, n_blocks = _contract_edges(edges, links_per_block, seed)
        release(compressed_edges)
        if n_blocks == 1:
            return star_edges
        compressed_edges = store(_compress_paths(star_edges).distinct())
        release(star_edges)
        edges = compressed_edges.select("node", "root")
        if compressed_edges.where("moved").isEmpty():
            return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return lookup(df, components, ["node"]).withColumn("root", coalesce("root", "node"))
