"""Score document quality using two fixed rules and boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, greatest, lit

from offerpath.llm.arrays import (
    Words,
    sizes_to_offsets,
    distinct,
    mix64,
    text_bytes,
    slice_by_text_bytes,
    window_hashes,
)
from offerpath.llm.boosting import BoostSettings, Forest, fit_forest
from offerpath.llm.labels import drawn, resolve_labels
from offerpath.llm.tasks import make_arrow_udf

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Character classes to count in each text, keyed by statistic name.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_stops": b".!?",
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_short_words",
    *_COUNTED_CHARACTERS,
)

# Model features as (statistic, divisor, monotonic constraint). The constraint sets how quality may
# change as the ratio rises: 1 increasing, -1 decreasing, 0 unconstrained.
_FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_capitals", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def _count_distinct_per_text(
    text_idx: np.ndarray, codes: np.ndarray, texts: int
) -> np.ndarray:
    return np.bincount(distinct(text_idx << 32 | codes) >> 32, minlength=texts)


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Flag the words in any window that repeats within its text, comparing by 64-bit hash."""
    text_idx = words.owners
    hashes = window_hashes(mix64(text_idx << 32 | words.codes), REPEAT_WINDOW)
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    is_repeated = np.zeros(len(text_idx), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[order[duplicates] + shift] = is_repeated[
            order[duplicates + 1] + shift
        ] = True
    return is_repeated


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct_per_text(text_idx, codes, len(texts)),
    }


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = text_bytes(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    per_word = {
        "word_chars": word_lengths,
        "n_short_words": word_lengths <= 3,
        "n_repeat_words": _flag_repeated_words(words),
        "n_doubled_words": np.diff(words.owners << 32 | words.codes, prepend=-1) == 0,
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        is_counted = np.isin(np.arange(256), list(characters))[vocab_bytes]
        per_word[name] = np.diff(sizes_to_offsets(is_counted)[vocab_offsets])[
            words.codes
        ]
    counts = {
        name: np.diff(sizes_to_offsets(values)[words.bounds])
        for name, values in per_word.items()
    }
    counts |= _line_counts(texts)
    counts["n_words"] = words.counts
    counts["n_distinct_words"] = _count_distinct_per_text(
        words.owners, words.codes, len(texts)
    )
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _compute_statistics_in_chunks(texts: pa.Array) -> pa.StructArray:
    return pa.concat_arrays(
        [_compute_statistics(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns for each full ``text``. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words in any 5-gram that repeats within the text, and ``n_doubled_words`` counts words
    equal to the previous word.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    counts = make_arrow_udf(_compute_statistics_in_chunks, f"struct<{fields}>")("text")
    return docs.withColumns({name: counts[name] for name in STATISTICS})


def _feature_array() -> Column:
    def ratio(name: str, divisor: str | None) -> Column:
        return col(name) / (greatest(divisor, lit(1)) if divisor else 1)

    return array(*(ratio(name, divisor) for name, divisor, _ in _FEATURES)).alias(
        "features"
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURES))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostSettings = BoostSettings(),
    max_examples: int = 20_000,
) -> Forest:
    """Train the model on at most ``max_examples`` documents that have a ``quality`` label.

    Only the sampled ids are broadcast, and only their features are collected. Labels with a null id
    or value are ignored, and conflicting labels resolve to 1. With no labels, the model keeps every
    document.
    """
    sampled_labels = drawn(resolve_labels(labels, "quality"), max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = with_statistics(labelled).select("doc_id", "label", _feature_array())
    sample = drawn(examples, max_examples).toArrow()
    monotonic_constraints = [constraint for _, _, constraint in _FEATURES]
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(
        features, sample["label"].to_numpy(), monotonic_constraints, settings
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality_score`` and ``kept`` without a shuffle.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or
    if over 20% of its words are in repeated 5-grams. Other texts are marked ``kept`` if the model
    scores them at least ``min_score``. Duplicate rows are preserved, as are input columns unless an
    added column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        lambda features: pa.array(
            broadcast_model.value.probabilities(_to_feature_matrix(features))
        ),
        "double",
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        with_statistics(docs)
        .withColumns(
            {"base_failed": base_failed, "quality_score": score_udf(_feature_array())}
        )
        .withColumn("kept", ~col("base_failed") & (col("quality_score") >= min_score))
    )
