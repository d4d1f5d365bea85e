"""Group near-duplicate documents with a Hamming join on their b-bit MinHash signatures.

Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further
cost. The join then runs in two passes. The first verifies only each node's nearest neighbours,
which connects most components with a number of comparisons linear in their size. The second
verifies, in tiles, every pair within the signature distance that could still merge two components,
so no edge that affects the result is skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    monotonically_increasing_id,
    when,
)

from offerpath.llm.components import connected_components, build_star_edges, with_roots
from offerpath.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    shuffle_lookup,
    store,
    join_on_document_key,
)
from offerpath.llm.hamming import BLOCK_ROWS, MultiIndex
from offerpath.llm.shingles import SKETCH_SCHEMA, Shingling
from offerpath.llm.tasks import make_arrow_udf
from offerpath.llm.tiles import map_tiles_across_roots
from offerpath.operators.joins import lookup
from offerpath.workspace import release

# Margin the index covers beyond the expected distance at the threshold, in standard deviations.
_SAFETY_MARGIN = 4

# For block sizing, a text counts as this many signatures, plus one per _SHINGLES_PER_WEIGHT shingles.
_TEXT_WEIGHT = 4
_SHINGLES_PER_WEIGHT = 1024


def choose_index(shingling: Shingling, block_rows: int = BLOCK_ROWS) -> MultiIndex:
    """Return the most selective index that safely covers pairs at the similarity threshold.

    The defaults give 32 chunks of 5 symbols with one error each, and a maximum distance of 63. A
    pair with a similarity of exactly 0.75 exceeds that with a probability of about 2 in 100,000.
    """
    symbols = shingling.permutations
    mismatch_rate = 1 - shingling.min_similarity
    required_distance = (
        symbols * mismatch_rate
        + _SAFETY_MARGIN * (symbols * mismatch_rate * (1 - mismatch_rate)) ** 0.5
    )
    chunk_sizes = [size for size in range(1, 11) if symbols % size == 0]
    indexes = (
        MultiIndex(symbols, shingling.symbol_type, size, min(1, size - 1), block_rows)
        for size in reversed(chunk_sizes)
    )
    return next(
        index
        for index in indexes
        if index.max_distance >= min(required_distance, symbols - 1)
    )


def _build_signature_nodes(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``node``. One row per node has ``signature``."""
    sketch = make_arrow_udf(shingling.sketches, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = texts.select(*DOCUMENT_KEY, sketch).select(*DOCUMENT_KEY, "sketch.*")
    with_row_ids = store(sketches.withColumn("row", monotonically_increasing_id()))
    has_words = col("n_shingles") > 0
    first_rows = (
        with_row_ids.where(has_words)
        .groupBy("set_hash")
        .agg(F.min("row").alias("first"))
    )
    nodes = store(
        lookup(with_row_ids, first_rows, ["set_hash"]).select(
            *DOCUMENT_KEY,
            "n_shingles",
            coalesce("first", "row").alias("node"),
            when(col("row") == col("first"), col("signature")).alias("signature"),
        )
    )
    release(with_row_ids)
    return nodes


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, shingling: Shingling
) -> DataFrame:
    texts = candidates.select("node", "text")
    other_texts = texts.withColumnRenamed("text", "other_text")
    joined = lookup(lookup(pairs, texts, ["node"]), other_texts, [("partner", "node")])
    is_similar = make_arrow_udf(shingling.are_similar, "boolean")
    return store(
        joined.where(is_similar("text", "other_text")).select("node", "partner")
    )


def _verify_pairs_in_tiles(
    shingling: Shingling, index: MultiIndex, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield edges between roots joined by a verified pair. One match per root pair is enough."""
    texts = batch["text"].dictionary_encode()
    shingle_sets = list(shingling.sets(texts.dictionary))
    codes = texts.indices.to_pylist()
    roots, edges = batch["root"].to_pylist(), set()
    for left_idx, right_idx in zip(*index.near_rows(batch).tolist()):
        edge = (roots[left_idx], roots[right_idx])
        if edge not in edges and shingling.is_similar(
            shingle_sets[codes[left_idx]], shingle_sets[codes[right_idx]]
        ):
            edges.add(edge)
    endpoints = np.array(list(edges), np.int64).reshape(-1, 2).T
    yield dict(zip(("node", "partner"), build_star_edges(*endpoints)))


def _find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    shingling: Shingling,
    index: MultiIndex,
) -> DataFrame:
    """Find the edges between ``components``. Texts are shuffled once per tile, not per pair."""
    signatures = candidates.select("node", "signature")
    candidate_buckets = index.neighbourhoods(
        store(with_roots(members, components)), signatures
    )
    weight = _TEXT_WEIGHT + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)
    with_texts = store(
        lookup(
            with_roots(candidate_buckets, components), candidates, ["node"]
        ).withColumn("weight", weight)
    )
    return map_tiles_across_roots(
        with_texts.select("node", "bucket", "root", "weight"),
        with_texts.select("node", "signature", "text"),
        index.block_rows,
        partial(_verify_pairs_in_tiles, shingling, index),
    )


def _assign_components(
    docs: DataFrame, shingling: Shingling, index: MultiIndex | None
) -> DataFrame:
    index = index or choose_index(shingling)
    texts = select_keyed_texts(docs)
    nodes = _build_signature_nodes(texts, shingling)
    representatives = nodes.where(col("signature").isNotNull())
    members = index.members(representatives.select("node", "signature"))
    candidate_nodes = lookup(
        representatives, members.select("node").distinct(), ["node"], "left_semi"
    )
    candidates = store(
        shuffle_lookup(texts, candidate_nodes, DOCUMENT_KEY, "inner").dropDuplicates(
            ["node"]
        )
    )
    signatures = candidates.select("node", "signature")

    nearest_edges = _verify_candidate_pairs(
        index.nearest_pairs(members, signatures), candidates, shingling
    )
    components = connected_components(nearest_edges)
    remaining_edges = _find_cross_component_edges(
        members, candidates, components, shingling, index
    )
    components = connected_components(store(components.union(remaining_edges)))
    release(members, candidates)

    nodes_with_roots = with_roots(nodes, components)
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(nodes_with_roots, component_ids, ["root"])


def group_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling(), index: MultiIndex | None = None
) -> DataFrame:
    """Group documents whose shingle sets meet the similarity threshold, verified on the full sets.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether it has that id).

    Texts that are null or have no words never match. Duplicate rows get the same result. Null ids
    are ignored when picking ``component_id``, which is null only if all ids in the component are.
    Other columns are dropped.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, shingling, index).select(
        "doc_id", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling(), index: MultiIndex | None = None
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Rows with the
    same id and text are deduplicated to one.
    """
    min_id_docs = _assign_components(docs, shingling, index).where(
        "doc_id <=> component_id"
    )
    canonical_keys = store(
        min_id_docs.groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("ties"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("ties").alias("ties"))
    )
    canonical_docs = join_on_document_key(docs, canonical_keys, "left_semi")
    return (
        canonical_docs
        if canonical_keys.where("ties > 1").isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )
