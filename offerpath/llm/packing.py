"""Pack tokenised documents into training sequences by best-fit bin packing on a length histogram.

Pieces of the same length are interchangeable, so the packing plan needs only the count per length
(Krell et al., 2021). The plan matches running best-fit decreasing on individual pieces, but its
size depends only on the sequence length. Each piece is then assigned to a planned slot by its rank
among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offerpath.checks import InputError
from offerpath.llm.arrays import sizes_to_offsets, to_binary_array, slice_by_text_bytes
from offerpath.llm.bpe import PORTION_BYTES, Vocabulary, codec_for
from offerpath.llm.frames import store
from offerpath.llm.tasks import Batches, map_batches

SEQUENCE_TOKENS = 2048

# Target shard size and maximum shard count for ranking pieces of the same length.
_PIECES_PER_SHARD = 128
_MAX_SHARDS = 65_536


class Layout(NamedTuple):
    """A packing pattern used by ``sequences`` sequences, as ``runs`` of (length, piece count)."""

    free: int
    sequences: int
    runs: tuple[tuple[int, int], ...]

    def filled(self, n_sequences: int, length: int, n_pieces: int) -> "Layout":
        return Layout(
            self.free - length * n_pieces, n_sequences, (*self.runs, (length, n_pieces))
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan sequence layouts by running best-fit decreasing on a histogram of piece lengths.

    Each length adds at most two layouts, and a layout has fewer than ``sqrt(2 * capacity)`` runs
    because their lengths are distinct. The plan size is therefore bounded regardless of the counts.
    """
    layouts: list[Layout] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(layouts, (length,))
            is_new = best_fit_idx == len(layouts)
            layout = (
                Layout(capacity, remaining, ()) if is_new else layouts.pop(best_fit_idx)
            )
            per_sequence = min(layout.free // length, remaining)
            n_filled = min(layout.sequences, remaining // per_sequence)
            insort(layouts, layout.filled(n_filled, length, per_sequence))
            if n_filled < layout.sequences and not is_new:
                insort(layouts, layout._replace(sequences=layout.sequences - n_filled))
            remaining -= n_filled * per_sequence
    return layouts


def _build_slot_runs(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout run, mapping a range of piece ranks to sequence ids and offsets."""
    columns = (
        "run_length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    )
    rows, next_rank, sequence_id = [], {}, 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * layout.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += layout.sequences
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )


def _ranked(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each ``row`` with its ``length`` and zero-based ``rank`` among rows of that length.

    Rows are numbered within shards, then offset by the row count of that length's preceding shards.
    """
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    shard_counts = np.minimum(counts // _PIECES_PER_SHARD + 1, _MAX_SHARDS)
    shards_by_length = expr(f"array({', '.join(map(str, shard_counts))})")
    row_hash = xxhash64(struct("*"))
    length = col("length").cast("int")
    sharded = pieces.select(
        struct("*").alias("row"),
        length.alias("length"),
        row_hash.alias("lot"),
        pmod(row_hash, get(shards_by_length, length)).alias("shard"),
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("earlier", offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("lot")
    )
    numbered = sharded.withColumn("place", row_number).join(
        shard_offsets, ["length", "shard"]
    )
    return numbered.select(
        "row", "length", (col("earlier") + col("place") - 1).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and have no gaps. Duplicate rows each get their own slot, and a
    row hash breaks ties between equal lengths. Raises `InputError` if a length is null or outside
    1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten. Other
    columns are preserved; they are materialised and shuffled once.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = pieces.sparkSession.createDataFrame(
        _build_slot_runs(plan_layouts(histogram, capacity))
    )
    join_condition = expr(
        "length = run_length AND first_rank <= rank AND rank < end_rank"
    )
    return (
        _ranked(pieces, histogram, capacity)
        .join(broadcast(runs), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def _split_token_ids(
    ids: pa.ListArray, capacity: int, end_id: int
) -> tuple[np.ndarray, dict]:
    """Split token ids into pieces, returning each piece's document index and the piece columns."""
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
    ).astype("<u4")
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    packed = to_binary_array(
        tokens.view(np.uint8), tokens.itemsize * sizes_to_offsets(end - start)
    )
    return doc_idx, {
        "piece": piece_idx,
        "start": start,
        "length": end - start,
        "ids": packed,
    }


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. Only a document's first piece can be shorter than ``capacity``.

    A null or empty text yields one piece containing only ``end_id``. Every row produces its own
    pieces, including duplicates and rows with a null id. Other columns are dropped.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Batches) -> Iterator[dict]:
        codec = codec_for(broadcast_vocabulary.value)
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], PORTION_BYTES):
                doc_idx, columns = _split_token_ids(
                    codec.encode(batch["text"][chunk]), capacity, end_id
                )
                yield {"doc_id": batch["doc_id"][chunk].take(doc_idx), **columns}

    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    lengths = col("pieces.length").alias("lengths")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids.alias("ids"), lengths)
