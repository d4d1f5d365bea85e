"""Remove duplicate passages from a corpus using a range-partitioned sparse suffix array.

1. `suffix_sort.WindowGeometry` selects about one suffix in a hundred. Suffixes whose prefix hash is
   unique cannot start a duplicate and are filtered out.
2. The rest are range-partitioned into buckets by prefix, using sampled boundaries. Each bucket is
   sorted by multikey quicksort, and its duplicate windows are found by comparing bytes.
3. Boundaries can fall inside runs of equal suffixes, so frequent passages cannot skew a bucket.
   Windows at a boundary are therefore sorted again by their other side, and the few that are also
   at a boundary in that order are compared in full.

Hashes are only used to prune candidates, so the result is exact.

Word-based matching follows the same steps with one symbol per pair of adjacent words. Each symbol
is a 64-bit hash of the two words and the separator between them.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from offerpath.checks import InputError
from offerpath.llm.arrays import slice_by_text_bytes
from offerpath.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    shuffle_lookup,
    get_shuffle_partitions,
    store,
    join_on_document_key,
)
from offerpath.llm.suffix_sort import WindowGeometry, compare_windows
from offerpath.llm.tasks import Batches, map_batches
from offerpath.llm.word_pairs import PAIR_BYTES, spell_pairs, find_word_boundaries
from offerpath.session import session_settings
from offerpath.workspace import release

_KEY_SCHEMA = "doc_id long, text_hash long"
_ANCHOR_SCHEMA = f"{_KEY_SCHEMA}, anchor int, start int, end int, core_hash long"

# Each row is either a suffix record (``suffix`` is set) or a duplicate span (``start`` is set).
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, anchor int, suffix binary, flank binary, reaches array<int>, start int, end int"

# Keep the sample small: suffixes are long keys, and Spark collects the sample to pick range bounds.
_RANGE_SAMPLING_CONF = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 12}

SymbolEncoder = Callable[[list[bytes]], list[bytes]]


def _encode_symbols(texts: pa.Array, spell: SymbolEncoder) -> Iterator[bytes]:
    """Encode each text as symbols, working in chunks small enough to fit in the CPU cache."""
    for chunk in slice_by_text_bytes(texts, 2**17):
        yield from spell(texts[chunk].to_pylist())


def _take_columns(
    rows: pa.RecordBatch | pa.Table, indices: np.ndarray, *extra_cols: str
) -> dict:
    selected = pa.table(rows).select([*DOCUMENT_KEY, *extra_cols]).take(indices)
    return {name: selected[name].combine_chunks() for name in selected.column_names}


def _find_anchors(
    windows: WindowGeometry, spell: SymbolEncoder, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["data"]):
            texts = _encode_symbols(batch["data"][chunk], spell)
            blocks = [
                (i, block)
                for i, text in enumerate(texts)
                for block in windows.anchors(text)
            ]
            if not blocks:
                continue
            doc_idx = np.concatenate(
                [np.full(block.shape[1], i) for i, block in blocks]
            )
            values = np.concatenate([block for _, block in blocks], axis=1)
            columns = ("anchor", "start", "end", "core_hash")
            yield _take_columns(batch[chunk], doc_idx) | dict(zip(columns, values))


def _build_suffix_records(
    windows: WindowGeometry, spell: SymbolEncoder, batches: Batches
) -> Iterator[dict]:
    """Build the suffix records for the candidate anchors.

    Two copies of a duplicate row are enough to find all its matches, so further copies are skipped.
    Repetitive text produces many identical records. Their spans are emitted directly, and only one
    of the records needs sorting.
    """
    width = windows.width
    for batch in batches:
        key_counts = Counter()
        for chunk in slice_by_text_bytes(batch["data"]):
            locations = defaultdict(list)
            keys = zip(*(batch[name][chunk].to_pylist() for name in DOCUMENT_KEY))
            texts = _encode_symbols(batch["data"][chunk], spell)
            for key, data, candidates in zip(keys, texts, batch["wanted"][chunk]):
                key_counts[key] += 1
                anchors = candidates.values.flatten().to_numpy().reshape(-1, 3)
                for anchor, start, end in (
                    anchors.tolist() if key_counts[key] <= 2 else ()
                ):
                    start_byte = start * width
                    anchor_byte = anchor * width
                    end_byte = end * width
                    sides = (
                        data[anchor_byte:end_byte],
                        data[start_byte:anchor_byte][::-1],
                    )
                    locations[sides].append((*key, anchor, start, end))
            records = (
                (*matches[0][:3], *sides) for sides, matches in locations.items()
            )
            yield dict(zip((*DOCUMENT_KEY, "anchor", "suffix", "flank"), zip(*records)))
            spans = (
                span
                for matches in locations.values()
                if len(matches) > 1
                for span in matches
            )
            yield dict(zip((*DOCUMENT_KEY, "anchor", "start", "end"), zip(*spans)))


def _sort_bucket(
    windows: WindowGeometry, forwards: bool, batches: Batches
) -> Iterator[dict]:
    """Yield the span covered by each record's duplicate windows, then the boundary records."""
    if not (record_batches := list(batches)):
        return
    records = pa.Table.from_batches(record_batches)
    is_duplicate, at_boundary = compare_windows(records, windows)

    duplicate_idx = np.flatnonzero(is_duplicate.any(axis=0))
    flank_reach = windows.spread - 1 - is_duplicate[:, duplicate_idx].argmax(axis=0)
    suffix_reach = windows.spread - 1 - is_duplicate[::-1, duplicate_idx].argmax(axis=0)
    before, after = (
        (flank_reach, suffix_reach) if forwards else (suffix_reach, flank_reach)
    )
    anchors = records["anchor"].to_numpy()[duplicate_idx]
    spans = {"start": anchors - before, "end": anchors + windows.core + after}
    yield _take_columns(records, duplicate_idx) | spans

    boundary_idx = np.flatnonzero(at_boundary.any(axis=0))
    reaches = [np.flatnonzero(at_boundary[:, i]).tolist() for i in boundary_idx]
    yield _take_columns(records, boundary_idx, "anchor", "suffix", "flank") | {
        "reaches": reaches
    }


def _sort_records(
    records: DataFrame, n_buckets: int, windows: WindowGeometry, *, forwards: bool
) -> DataFrame:
    partitioned = records.repartitionByRange(
        max(n_buckets, 1), "suffix", *DOCUMENT_KEY, "anchor"
    )
    with session_settings(records.sparkSession, _RANGE_SAMPLING_CONF):
        return store(
            map_batches(
                partitioned, partial(_sort_bucket, windows, forwards), _MATCH_SCHEMA
            )
        )


def _swap_suffix_and_flank(records: DataFrame, windows: WindowGeometry) -> DataFrame:
    """Move the bytes before the core into ``suffix`` and the bytes after it into ``flank``."""
    core_bytes = windows.core * windows.width
    return records.select(
        *DOCUMENT_KEY,
        "anchor",
        concat(substring("suffix", 1, core_bytes), "flank").alias("suffix"),
        substring("suffix", core_bytes + 1, array_max("reaches") * windows.width).alias(
            "flank"
        ),
    )


def _find_cross_bucket_matches(
    swapped: DataFrame, windows: WindowGeometry
) -> DataFrame:
    """Return the spans of windows found in multiple buckets. A bucket emits each window once."""
    reach = col("reach")
    start = col("anchor") - reach
    span = struct(
        *DOCUMENT_KEY, start.alias("start"), (start + windows.length).alias("end")
    )
    return (
        swapped.withColumn("reach", explode("reaches"))
        .groupBy(
            substring("suffix", 1, (windows.core + reach) * windows.width),
            substring("flank", 1, (windows.spread - 1 - reach) * windows.width),
        )
        .agg(collect_list(span).alias("spans"))
        .where(size("spans") > 1)
        .select(inline("spans"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal ``removed`` ranges."""
    starts, ends = col("starts"), col("ends")
    run_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    run_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    runs = zip_with(
        run_starts, run_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return (
        spans.groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
        .select(*DOCUMENT_KEY, runs.alias("removed"))
    )


def _select_text_bytes(docs: DataFrame, min_bytes: int) -> DataFrame:
    texts = select_keyed_texts(docs).where(octet_length("text") >= min_bytes)
    return texts.select(*DOCUMENT_KEY, col("text").cast("binary").alias("data"))


def _find_duplicate_symbol_spans(
    texts: DataFrame, windows: WindowGeometry, spell: SymbolEncoder, bucket_rows: int
) -> DataFrame:
    """Find and materialise each text's ``removed`` ranges, in symbols encoded by ``spell``."""
    anchors = store(
        map_batches(texts, partial(_find_anchors, windows, spell), _ANCHOR_SCHEMA)
    )
    duplicate_hashes = store(
        anchors.groupBy("core_hash").count().where(col("count") > 1)
    )
    candidate_anchors = store(
        shuffle_lookup(anchors, duplicate_hashes, ["core_hash"], "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(array("anchor", "start", "end")).alias("wanted"))
    )
    release(anchors, duplicate_hashes)

    candidate_texts = shuffle_lookup(texts, candidate_anchors, DOCUMENT_KEY, "inner")
    extracted = store(
        map_batches(
            candidate_texts,
            partial(_build_suffix_records, windows, spell),
            _MATCH_SCHEMA,
        )
    )
    release(candidate_anchors)
    records = extracted.where(col("start").isNull()).drop("reaches", "start", "end")
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(records.count() / bucket_rows)
    )
    forward_pass = _sort_records(records, n_buckets, windows, forwards=True)
    boundary_records = forward_pass.where(col("reaches").isNotNull())
    n_buckets = math.ceil(boundary_records.count() / bucket_rows)
    backward_pass = _sort_records(
        _swap_suffix_and_flank(boundary_records, windows),
        n_buckets,
        windows,
        forwards=False,
    )
    local_spans = (
        extracted.union(forward_pass)
        .union(backward_pass)
        .select(*DOCUMENT_KEY, "start", "end")
        .dropna(subset="start")
    )
    merged_spans = store(
        _merge_spans(
            local_spans.union(_find_cross_bucket_matches(backward_pass, windows))
        )
    )
    release(extracted, forward_pass, backward_pass)
    return merged_spans


def _word_pairs_to_byte_spans(batches: Batches) -> Iterator[dict]:
    """Convert word-pair ranges to byte spans, from the first word's start to the last's end."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["data"]):
            spans = set()
            for row in batch[chunk].to_pylist():
                starts, ends = find_word_boundaries(row["data"])
                for pair_span in row["removed"]:
                    start = int(starts[pair_span["start"]])
                    end = int(ends[pair_span["end"]])
                    spans.add((row["doc_id"], row["text_hash"], start, end))
            yield dict(zip((*DOCUMENT_KEY, "start", "end"), zip(*spans)))


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 40_000,
    min_words: int | None = None,
) -> DataFrame:
    """Return the key and the ``removed`` byte ranges of each document with duplicate passages.

    If ``min_words`` is set, ``removed_by_bytes`` holds the ranges matched by ``min_bytes`` alone,
    or null if there are none.
    """
    if min_bytes < 1:
        raise InputError("min_bytes must be positive")
    if min_words is not None and min_words < 2:
        raise InputError("min_words must be at least 2")
    byte_spans = _find_duplicate_symbol_spans(
        _select_text_bytes(docs, min_bytes),
        WindowGeometry(min_bytes),
        list,
        bucket_rows,
    )
    if min_words is None:
        return byte_spans

    texts = _select_text_bytes(docs, 2 * min_words - 1)
    pair_spans = _find_duplicate_symbol_spans(
        texts, WindowGeometry(min_words - 1, PAIR_BYTES), spell_pairs, bucket_rows
    )
    matched_texts = shuffle_lookup(texts, pair_spans, DOCUMENT_KEY, "inner")
    word_spans = map_batches(
        matched_texts, _word_pairs_to_byte_spans, f"{_KEY_SCHEMA}, start int, end int"
    )
    merged_spans = _merge_spans(
        byte_spans.select(*DOCUMENT_KEY, inline("removed")).union(word_spans)
    )
    spans = store(
        shuffle_lookup(
            merged_spans,
            byte_spans.withColumnRenamed("removed", "removed_by_bytes"),
            DOCUMENT_KEY,
        )
    )
    release(byte_spans, pair_spans)
    return spans


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Move a position by ``step`` until it is no longer inside a UTF-8 character."""
    boundary = position + 3 * step
    for shift in (2, 1, 0):
        is_continuation = substring(data, position + shift * step + 1, 1).between(
            b"\x80", b"\xbf"
        )
        boundary = when(is_continuation, boundary).otherwise(position + shift * step)
    return boundary


def _remove_spans(data: Column, spans: Column, *, whole_characters: bool) -> Column:
    """Concatenate the bytes outside ``spans``. They are cast to string without UTF-8 validation."""

    def slice_segment(start: Column, end: Column) -> Column:
        if whole_characters:
            start = _align_to_char_boundary(data, start, 1)
            end = _align_to_char_boundary(data, end, -1)
        return substring(data, start + 1, end - start).cast("string")

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    return array_join(zip_with(starts, ends, slice_segment), "")


def drop_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 40_000,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    If ``min_words`` is set, duplicate passages of that many whole words are also removed,
    regardless of byte length. Words are split on whitespace, and the punctuation around a passage
    may differ. This also adds ``removed_by_bytes`` and ``kept_by_bytes``, which hold the results
    for ``min_bytes`` alone.

    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Adds ``n_bytes`` (the original text size), ``removed`` (maximal removed
    byte ranges, from ``start`` to ``end`` exclusive) and ``kept_bytes``. ``text`` is replaced by
    the kept bytes, minus any partial UTF-8 characters. Each task sorts about ``bucket_rows``
    suffixes.

    A null text stays null and is treated as empty. Duplicate rows match each other. Ids do not
    affect matching, so they may be null or non-unique. Input columns are preserved unless an added
    column has the same name.
    """
    spans = find_duplicate_spans(docs, min_bytes, bucket_rows, min_words)
    data = col("kept_bytes")
    removed = col("removed")
    annotated = join_on_document_key(docs, spans).withColumns(
        {
            "removed": coalesce(removed, array()),
            "kept_bytes": coalesce("text", lit("")).cast("binary"),
        }
    )
    if min_words is not None:
        byte_spans = coalesce("removed_by_bytes", array())
        remaining = _remove_spans(data, byte_spans, whole_characters=False).cast(
            "binary"
        )
        annotated = annotated.withColumns(
            {"removed_by_bytes": byte_spans, "kept_by_bytes": remaining}
        )
    cleaned_text = _remove_spans(data, removed, whole_characters=True)
    return annotated.withColumns(
        {
            "n_bytes": octet_length(data).cast("long"),
            "kept_bytes": _remove_spans(data, removed, whole_characters=False).cast(
                "binary"
            ),
            "text": when(size(removed) > 0, cleaned_text).otherwise(col("text")),
        }
    )
