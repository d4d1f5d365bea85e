import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from offerpath.llm import queries
from offerpath.llm.passages import drop_duplicate_passages
from offerpath.llm.suffix_sort import multikey_quicksort
from offerpath.llm.word_pairs import spell_pairs, find_word_boundaries
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, get_tables_dir

WORD_PATTERN = re.compile(r"\w(?:\S*\w)?|(?<!\S)[^\w\s]++(?!\S)")


def reference_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[pos : pos + min_bytes]) for pos in range(len(t) - min_bytes + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, text), data, doc_hashes in zip(rows, texts, window_hashes):
        mask = bytearray(b"." * len(data))
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            mask[pos : pos + min_bytes] = b"x" * min_bytes
        kept_segments = [
            data[slice(*match.span())] for match in re.finditer(rb"\.+", mask)
        ]
        removed_spans = [match.span() for match in re.finditer(rb"x+", mask)]
        deduped_text = text and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        results.append(
            (doc_id, len(data), removed_spans, b"".join(kept_segments), deduped_text)
        )
    return results


def reference_dedup_with_words(
    rows: list[tuple], min_bytes: int, min_words: int
) -> list[tuple]:
    """Summarise `reference_dedup`, adding the removed byte count and text after byte- and word-level dedup."""
    texts = [text or "" for _, text in rows]
    word_matches = [list(WORD_PATTERN.finditer(text)) for text in texts]
    ngram_spans = [
        [(a.start(), b.end()) for a, b in zip(words, words[min_words - 1 :])]
        for words in word_matches
    ]
    counts = Counter(
        text[start:end]
        for text, spans in zip(texts, ngram_spans)
        for start, end in spans
    )
    results = []
    for (doc_id, size, removed_spans, kept_bytes, deduped_text), text, spans in zip(
        reference_dedup(rows, min_bytes), texts, ngram_spans
    ):
        offsets = [0, *accumulate(len(character.encode()) for character in text)]
        masked_bytes = bytearray(text.encode())
        for start, end in removed_spans + [
            (offsets[a], offsets[b]) for a, b in spans if counts[text[a:b]] > 1
        ]:
            masked_bytes[start:end] = b"\xff" * (end - start)
        summary = (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        results.append(
            (
                *summary,
                masked_bytes.count(b"\xff"),
                deduped_text and masked_bytes.decode(errors="ignore"),
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], min_bytes: int, bucket_rows: int
) -> None:
    deduped_df = drop_duplicate_passages(documents(spark, rows), min_bytes, bucket_rows)
    result_df = deduped_df.select(
        "doc_id", "n_bytes", "removed", "kept_bytes", "text", "data"
    )
    assert_rows(
        result_df, [(*row, "theirs") for row in reference_dedup(rows, min_bytes)]
    )


@pytest.mark.parametrize("rows", [0, 1, 2, 3000])
def test_multikey_quicksort_orders_rows_with_long_common_prefixes(rows):
    keys = np.random.default_rng(rows).choice(
        [0, 1, 2**63], (rows, 9), p=[0.8, 0.1, 0.1]
    )
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("length", [1, 9, 20])
def test_removes_duplicates_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    alphabet = ["a", "\x00", "é", "😀"]
    weights = [12, 4, 1, 0.2]
    texts = (
        "".join(rng.choices(alphabet, weights, k=rng.randint(0, 60))) for _ in range(99)
    )
    assert_matches_reference(
        spark, [*enumerate(texts), (99, "unique")], length, bucket_rows=500 // length
    )


def test_removes_frequent_passage_at_exact_byte_offsets(spark):
    rng = random.Random(0)
    passage = generate_text(0, 100)

    def generate_padding() -> str:
        return "".join(rng.choices("aé", k=rng.randint(0, 12)))

    slices = ((rng.randint(0, 3) * 40, rng.randint(330, 380)) for _ in range(300))
    texts = [
        generate_padding() + passage[start : start + size] + generate_padding()
        for start, size in slices
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 400, bucket_rows=20)


def test_handles_edge_case_long_and_self_repeating_texts(spark):
    shared_text = "".join(random.Random(1).choices("abcdefgh", k=799))
    long_text = generate_text(2, 40_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"1{shared_text[:400]}2{shared_text[400:]}3"),
        (2, f"4{shared_text[:400]}5{shared_text[400:]}6"),
        (3, "z" * 401),
        (4, "y" * 400),
        (5, long_text),
        (6, long_text[57_000:64_000]),
    ]
    assert_matches_reference(spark, rows, 400, bucket_rows=40_000)


def test_removes_word_and_byte_level_duplicates_across_bucket_boundaries(spark):
    rng = random.Random(0)
    words = ["a ", "é ", "a\n", "日本 ", "b" * 30 + " "]
    weights = [12, 6, 1, 1, 0.5]
    texts = [
        "".join(rng.choices(words, weights, k=rng.randint(0, 50))) for _ in range(99)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    ngram_matches = [
        list(re.finditer(rb"(?<!\S)(?=((\S+\s){10}\S+))", (t or "").encode()))
        for _, t in rows
    ]
    counts = Counter(match[1] for doc_matches in ngram_matches for match in doc_matches)
    expected = []
    for (doc_id, size, removed_spans, *_), doc_matches in zip(
        reference_dedup(rows, 45), ngram_matches
    ):
        mask = bytearray(size)
        for start, end in removed_spans + [
            match.span(1) for match in doc_matches if counts[match[1]] > 1
        ]:
            mask[start:end] = b"x" * (end - start)
        expected.append((doc_id, [match.span() for match in re.finditer(rb"x+", mask)]))
    deduped_df = drop_duplicate_passages(
        documents(spark, rows), 45, bucket_rows=40, min_words=11
    )
    assert_rows(deduped_df.select("doc_id", "removed"), expected)


def test_word_byte_offsets_are_exact_for_unicode_and_invalid_utf8():
    rng = random.Random(0)
    # The invalid UTF-8 is synthetic test data.
    fragments = [
        *(c.encode() for c in "a_7é日𝒜²(.’😀\0\u0301  \n\x1c\xa0\u3000"),
        b"\xff",
        b"\xe6",
    ]
    for size in [*range(30)] * 50:
        data = b"".join(rng.choices(fragments, k=size))
        text = data.decode(errors="surrogateescape")
        offsets = [
            0,
            *accumulate(len(c.encode(errors="surrogateescape")) for c in text),
        ]
        expected = [
            (offsets[word.start()], offsets[word.end()])
            for word in WORD_PATTERN.finditer(text)
        ]
        assert list(zip(*find_word_boundaries(data))) == expected


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_word_pairs_map_one_to_one_to_symbols(count):
    rng = random.Random(0)
    fragments = ["a", "b", "é", "\0", ",", "c" * 7, "c" * 20, " ", " ", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(count)]
    mappings = set()
    for text, encoded in zip(
        texts, spell_pairs([text.encode() for text in texts]), strict=True
    ):
        pairs = [
            text[a.start() : b.end()] for a, b in pairwise(WORD_PATTERN.finditer(text))
        ]
        mappings.update(
            zip(pairs, np.frombuffer(encoded, np.uint64).tolist(), strict=True)
        )
    assert (
        len(mappings)
        == len({pair for pair, _ in mappings})
        == len({symbol for _, symbol in mappings})
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_passages(documents(spark, [])).collect() == []


def test_passage_dedup_query_matches_reference(spark):
    expected = reference_dedup_with_words(
        load_fixture_rows("documents", "doc_id", "text"), 400, 51
    )
    assert_rows(queries.passage_dedup(spark, get_tables_dir("sf0.01")), expected)


def test_passage_dedup_query_removes_duplicates_over_50_words_and_under_400_bytes(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in (("é", 51), ("b", 50))
    )
    long_passage = generate_text(1, 100)
    rows = [
        (1, f"one ({over_limit}) two"),
        (None, f"three {over_limit}, four {long_passage}"),
        (3, f"five {at_limit} six"),
        (3, f"seven {at_limit} eight {long_passage}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    create_df(spark, DOCS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.passage_dedup(spark, str(tmp_path))
    assert_rows(result_df, reference_dedup_with_words(rows, 400, 51))
    short_passage_df = result_df.where("doc_id = 1").select(
        "n_removed", "n_removed_with_words", "text"
    )
    assert_rows(short_passage_df, [(0, len(over_limit.encode()), "one () two")])
