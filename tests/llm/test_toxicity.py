import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerpath.llm import queries, text_cnn, toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, get_tables_dir

# Made-up insults for the tests.
INSULTS = ["grumblewort", "snarkfish", "blighterkin"]


def generate_labelled_texts(doc_ids: range) -> list[tuple[int, str, int]]:
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 60).split()
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(range(200))
    labels = [(doc_id, None, label) for doc_id, _, label in rows]
    labels += [(0, 1, 0), (None, 1, 1), (1, 1, None)]
    docs_df = documents(spark, [row[:2] for row in rows] + EDGE_CASE_DOCUMENTS)
    return toxicity.fit_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, [*labels, (900, 1, 0)])
    )


def test_detects_single_insult_at_any_position_and_text_length(spark, model):
    long_text = generate_text(1, 150_000)
    toxic_rows = [
        (1, f"{long_text} Snarkfish!"),
        (2, f"(GRUMBLEWORTS) {long_text}"),
        (3, "blighterkin"),
    ]
    docs_df = documents(spark, [*toxic_rows, (4, long_text), *EDGE_CASE_DOCUMENTS])
    scored_df = toxicity.score_toxicity(docs_df, model)
    rows = scored_df.select("doc_id", "score", "label").collect()
    assert sorted(row.doc_id for row in rows if row.score >= 0.7) == [1, 2, 3]
    assert len(rows) == 4 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 and row.label == "theirs" for row in rows)


def test_batch_scores_match_individual_scores(model):
    texts = [text for _, text, _ in generate_labelled_texts(range(300, 330))] + [
        None,
        "",
        "snarkfish",
        "ba",
    ]
    individual_scores = [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    def generate_texts(seeds: range) -> pa.Array:
        phrases = ("off goes", "goes off")
        return pa.array(
            [
                f"{generate_text(seed, 4)} {phrases[seed % 2]} {generate_text(-seed, 3)}"
                for seed in seeds
            ]
        )

    settings = text_cnn.CnnSettings(min_steps=600)
    network = text_cnn.train_cnn(
        generate_texts(range(600)), np.arange(600) % 2, settings
    )
    assert (
        (network.score(generate_texts(range(600, 800))) >= 0.5) == np.arange(200) % 2
    ).mean() > 0.95


def test_training_sample_respects_byte_limit_per_label(spark):
    rows = generate_labelled_texts(range(200))
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, 1, label) for doc_id, _, label in rows]
    )
    sample = toxicity.sample_training_data(
        docs_df, labels_df, toxicity.TrainingLimits(20, 5000)
    ).collect()
    for label in (0, 1):
        assert (
            4000
            < sum(len(row.text.encode()) for row in sample if row.label == label)
            <= 5000
        )


def test_calibrates_threshold_per_language(spark):
    rows = [
        (1, "en", 0.2),
        (2, "en", 0.405),
        (3, "de", 0.855),
        (4, "de", 1.0),
        (5, "fr", 0.8),
    ]
    rows += [(6, None, 0.1), (7, None, 0.9), (8, "en", 0.5), (None, "es", 0.69)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id in (2, 4, 7))) for doc_id in range(1, 8)],
    )
    scored_df = create_df(spark, "doc_id long, lang string, score double", rows)
    flagged_df = toxicity.flag_toxic(scored_df, labels_df)
    thresholds = {"en": 0.4, "de": 0.86}
    expected = [
        (*row, thresholds.get(row[1], 0.7), row[0] in (2, 4, 5, 7, 8)) for row in rows
    ]
    assert_rows(flagged_df, expected)


def test_untrained_model_returns_neutral_scores_and_handles_empty_input(spark):
    untrained_model = toxicity.fit_toxicity(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.score(pa.array(["snarkfish", None])).tolist() == [0.5, 0.5]
    assert (
        toxicity.score_toxicity(documents(spark, []), untrained_model).collect() == []
    )


def test_toxicity_query_meets_f1_target_on_held_out_documents(spark):
    rows = queries.toxicity_scores(spark, get_tables_dir("sf0.1")).collect()
    labels = dict(load_fixture_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    pairs = [(row.predicted, labels.get(row.doc_id)) for row in rows if row.held_out]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        > 0.9
    )
