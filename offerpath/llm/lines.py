"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Uses a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A *variant* of a line has a
wildcard at some position, either inserted or replacing the character there. Two distinct lines
share a variant if and only if they differ by one insertion, deletion or substitution. All lines
with the same variant are therefore near-duplicates, and each is compared only with the earliest.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    ltrim,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from offerpath.checks import InputError
from offerpath.llm.frames import (
    DOCUMENT_KEY,
    FINGERPRINT_COLUMNS,
    fingerprint,
    select_keyed_texts,
    shuffle_lookup,
    store,
    join_on_document_key,
)
from offerpath.operators.joins import lookup
from offerpath.workspace import release

_LINE_KEY = (*DOCUMENT_KEY, "line_no")

# Lengths are rounded down to a multiple of this, so most lines fall into a single length bucket.
_LENGTH_BUCKET_WIDTH = 4
_PARTS_PER_PASS = 16
_MAX_SPAN_CHARS = 32


def _split_lines() -> Column:
    return split("text", "\n")


def _length_buckets(length: Column) -> Column:
    """Return one or two length buckets, such that texts within one edit share at least one."""
    lengths = (length, greatest(length - 1, lit(0)))
    return array_distinct(
        array(*(value - value % _LENGTH_BUCKET_WIDTH for value in lengths))
    )


def _build_line_index(texts: DataFrame, min_near_chars: int) -> DataFrame:
    """Return the key, fingerprint and prefix/suffix hashes (``halves``) of each non-blank line."""
    lines = (
        texts.select(*DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line"))
        .where(ltrim("line", lit(" \t\v\f\r")) != "")
        .withColumn("length", F.length("line"))
    )

    def hash_halves(rounded_length: Column) -> Column:
        half_length = (rounded_length / 2).cast("int")
        halves = (left("line", half_length), right("line", half_length))
        return array(
            *(
                xxhash64(rounded_length, lit(side), half)
                for side, half in enumerate(halves)
            )
        )

    hashes = flatten(transform(_length_buckets(col("length")), hash_halves))
    is_long_enough = col("length") >= min_near_chars
    return lines.select(
        *_LINE_KEY, *fingerprint("line"), when(is_long_enough, hashes).alias("halves")
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().where(col("count") > 1)
    return shuffle_lookup(df, duplicate_keys, [key], "left_semi")


def _lookup_line_text(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each line key."""
    line_numbers = line_keys.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line_no").alias("wanted")
    )
    split_docs = shuffle_lookup(texts, line_numbers, DOCUMENT_KEY, "inner").select(
        *DOCUMENT_KEY, "wanted", explode(array(_split_lines())).alias("lines")
    )
    selected_lines = transform(
        "wanted", lambda i: struct(i.alias("line_no"), get("lines", i).alias("line"))
    )
    return split_docs.select(*DOCUMENT_KEY, inline(selected_lines))


def _split_prefix_suffix(
    column: str, prefix_len: Column, suffix_len: Column
) -> tuple[Column, Column, Column]:
    """Split a string column into its prefix, middle and suffix."""
    middle = substring(
        column, prefix_len + 1, F.length(column) - prefix_len - suffix_len
    )
    return left(column, prefix_len), middle, right(column, suffix_len)


def _narrow_edit_spans(spans: DataFrame) -> DataFrame:
    """Split each span into parts and keep those whose surrounding text matches another line.

    ``zone`` holds the span of a line that may contain its single edit. ``context`` is a hash of the
    ``before`` characters preceding it and the ``after`` characters following it. Variants with
    their wildcard in any other part cannot match.
    """
    rounded_length = col("rounded")
    part = col("part")
    num_parts = least(
        lit(_PARTS_PER_PASS), (rounded_length / _LENGTH_BUCKET_WIDTH).cast("int") + 1
    )
    prefix_len = (part.cast("long") * rounded_length / num_parts).cast("int")
    suffix_len = rounded_length - (
        (part + 1).cast("long") * rounded_length / num_parts
    ).cast("int")
    prefix, span, suffix = _split_prefix_suffix("zone", prefix_len, suffix_len)
    subspans = (
        spans.withColumn("rounded", explode(_length_buckets(F.length("zone"))))
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .select(
            *_LINE_KEY,
            (col("before") + prefix_len).alias("before"),
            (col("after") + suffix_len).alias("after"),
            xxhash64("context", rounded_length, part, prefix, suffix).alias("context"),
            span.alias("zone"),
        )
    )
    return _filter_duplicate_keys(subspans, "context")


def _find_edit_spans(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return spans that may contain edits: short ones if ``max_edits`` is 1, else whole lines."""
    initial_cols = dict.fromkeys(("before", "after", "context"), lit(0))
    spans = lines.withColumnRenamed("line", "zone").withColumns(initial_cols)
    while (
        max_edits == 1 and not spans.where(F.length("zone") > _MAX_SPAN_CHARS).isEmpty()
    ):
        previous = spans
        spans = store(_narrow_edit_spans(spans))
        release(previous)
    return spans


def _hash_edit_variants(spans: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant formed by placing ``max_edits`` wildcards in a span."""
    position = shiftright("hole", 1)
    deleted_chars = col("hole") % 2
    for _ in range(max_edits):
        variants = spans.withColumn(
            "hole", explode(sequence(lit(0), 2 * F.length("zone")))
        )
        spans = variants.withColumns(
            {
                "context": xxhash64("context", left("zone", position)),
                "zone": substr("zone", position + deleted_chars + 1),
            }
        )
    return spans.select(
        *_LINE_KEY, "before", "after", xxhash64("context", "zone").alias("variant")
    )


def _verify_edit_distance(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Keep pairs whose lines are equal outside their spans and within ``max_edits`` inside them.

    Spark's ``levenshtein`` takes quadratic time, so it must not run on the whole of a long line.
    """
    keyed_lines = lines.select(struct(*_LINE_KEY).alias("place"), "line")
    earlier_lines = keyed_lines.withColumnRenamed("line", "earlier_line")
    joined = lookup(
        lookup(pairs, keyed_lines, ["place"]), earlier_lines, [("earlier", "place")]
    )
    current, earlier = (
        _split_prefix_suffix(column, col("before"), col("after"))
        for column in joined.columns[-2:]
    )
    is_near = levenshtein(current[1], earlier[1], max_edits) >= 0
    return joined.where(
        (current[0] == earlier[0]) & (current[2] == earlier[2]) & is_near
    )


def _find_near_duplicate_lines(
    first_occurrences: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the fingerprints of distinct lines within ``max_edits`` of an earlier line."""
    candidates = first_occurrences.where(col("halves").isNotNull())
    if max_edits == 1:
        candidates = _filter_duplicate_keys(
            candidates.select(*_LINE_KEY, explode("halves").alias("half")), "half"
        )
    lines = store(_lookup_line_text(candidates, texts))
    matches = store(
        _filter_duplicate_keys(
            _hash_edit_variants(_find_edit_spans(lines, max_edits), max_edits),
            "variant",
        )
    )
    matches = matches.select(
        "variant", struct(*_LINE_KEY).alias("place"), "before", "after"
    )
    earliest = matches.groupBy("variant").agg(F.min("place").alias("earlier"))
    pairs = lookup(matches, earliest, ["variant"]).where("earlier < place")
    verified = _verify_edit_distance(
        pairs.dropDuplicates(["place", "earlier"]), lines, max_edits
    )
    return verified.select(*fingerprint("line")).distinct()


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 10
) -> DataFrame:
    """Return the document key and 0-based ``line_no`` of each line `drop_duplicate_lines` drops."""
    if max_edits < 0:
        raise InputError("max_edits must not be negative")
    texts = select_keyed_texts(docs)
    index = store(_build_line_index(texts, min_near_chars))
    first_occurrences = store(
        index.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min(struct(*_LINE_KEY)).alias("first"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        )
        .select(*FINGERPRINT_COLUMNS, "first.*", "copies", "halves")
    )
    near_duplicates = _find_near_duplicate_lines(
        first_occurrences, texts, max_edits
    ).withColumn("is_near", lit(True))
    # Materialise so this gets its own shuffle and Spark can split a join skewed by a common line.
    duplicates = store(
        lookup(first_occurrences, near_duplicates, FINGERPRINT_COLUMNS)
        .where("copies > 1 OR is_near")
        .select(*FINGERPRINT_COLUMNS, struct(*_LINE_KEY).alias("first"), "is_near")
    )
    is_duplicate = col("is_near") | (struct(*_LINE_KEY) != col("first"))
    return (
        shuffle_lookup(index, duplicates, FINGERPRINT_COLUMNS, "inner")
        .where(is_duplicate)
        .select(*_LINE_KEY)
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 10
) -> DataFrame:
    """Remove from each ``text`` the lines within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then position. An earlier line counts
    even if it is itself removed. Blank lines are kept, and lines shorter than ``min_near_chars``
    match only exact duplicates. Adds ``n_lines`` and ``n_removed``.

    With one edit, runtime is linear in text size because only variants that can match are
    generated. With more edits, a line of n characters has roughly n ** max_edits variants, which is
    practical only for short lines.

    A null text stays null and has no lines; a text with all lines removed becomes empty. Null ids
    sort first, and texts sharing an id are ordered by hash. Rows with the same id and text count as
    one document and all get the same result. Other columns are preserved, except those with the
    same name as an added column.
    """
    duplicates = find_duplicate_lines(docs, max_edits, min_near_chars)
    removed = store(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("n_removed"))
    )
    # The count columns first hold the arrays they count, to avoid clashes with temporary names.
    split_docs = join_on_document_key(docs, removed).withColumn(
        "n_lines", _split_lines()
    )
    lines = col("n_lines")
    removed_idx = col("n_removed")
    retained_idx = array_except(sequence(lit(0), size(lines) - 1), removed_idx)
    deduplicated_text = array_join(
        transform(retained_idx, lambda line_no: get(lines, line_no)), "\n"
    )
    return split_docs.withColumns(
        {
            "text": when(removed_idx.isNull(), col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed": coalesce(array_size(removed_idx), lit(0)).cast("long"),
        }
    )
