import re
import zlib
from collections import Counter

import numpy as np

from offerpath.llm import quality, queries
from offerpath.llm.boosting import fit_forest
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, get_tables_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    signal = features @ [1, -1, 0] + 0.4 * np.sin(14 * features).sum(axis=1)
    labels = (signal + rng.normal(0, 0.3, 2000) > 0).astype(int)
    constrained, unconstrained = (
        fit_forest(features, labels, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    for step in ([0.1, 0, 0], [0, -0.1, 0]):
        margin_delta = constrained.margins(features + step) - constrained.margins(
            features
        )
        assert margin_delta.min() >= -1e-12 and margin_delta.max() > 0
        assert (
            unconstrained.margins(features + step) < unconstrained.margins(features)
        ).any()


def test_scores_edge_case_texts_without_training_labels(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a a a a a a"),
        (2, "a a a"),
        (3, "a a a\n \n \na a a\na a a\r\n#*$%&|<>@"),
        (4, f"1 2 3 4 5 {generate_text(4, 40)} 1 2 3 4 5"),
        (5, f"1 2 3 4 5 {generate_text(4, 39)} 1 2 3 4 5"),
        (6, generate_text(6, 200_000)),
    ]
    docs_df = documents(spark, rows)
    scored_df = quality.score_quality(
        docs_df, quality.fit_quality(docs_df, create_df(spark, LABELS_SCHEMA, []))
    )
    expected = [reference_statistics(*row) for row in rows]
    result_df = scored_df.select(*BASE_COLUMNS, "kept", "features")
    assert_rows(result_df, [(*row, not row[-1], "theirs") for row in expected])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, 1, 0), (None, 0, 0), (2, None, 0)])
    assert (
        quality.score_quality(
            docs_df, quality.fit_quality(docs_df, labels_df)
        ).collect()
        == []
    )


def test_quality_query_matches_reference_statistics_and_is_accurate_on_held_out_documents(
    spark,
):
    rows = queries.quality_verdicts(spark, get_tables_dir("sf0.01")).collect()
    expected = [
        reference_statistics(*row)
        for row in load_fixture_rows("documents", "doc_id", "text")
    ]
    assert_rows([[row[name] for name in BASE_COLUMNS] for row in rows], expected)
    labels = load_fixture_rows("labels", "doc_id", "quality")
    held_out_labels = {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    eval_rows = [
        row for row in rows if row.doc_id in held_out_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == held_out_labels[row.doc_id] for row in eval_rows]) > 0.97
    )
    assert not any(row.kept for row in rows if row.base_failed)
