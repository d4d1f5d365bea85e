"""Tests for the corpus pipeline. The documents and the insult are synthetic."""

import random

import pytest

import corpus_pipeline
from offerpath.llm.frames import store
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 90) for doc_id in range(100)}
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id, 40)} snarkfish {generate_text(-doc_id, 40)}"
    for doc_id in range(100, 130)
}
# A single long word, so documents containing it share no shingles.
PASSAGE = "".join(random.Random(0).choices("abcdefgh", k=500))
DUPLICATE_TEXTS = {
    200: f"{CLEAN_TEXTS[1]}!\nA line of its own",
    201: CLEAN_TEXTS[2],
    202: f"Nearly {CLEAN_TEXTS[3]} again",
    203: f"é{PASSAGE}1",
    204: f"ĩ{PASSAGE}2",
    205: PASSAGE,
}


def write_tables(spark, tables_dir, rows: list[tuple], labels: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text or "") or None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, document_rows)
    ).write.parquet(str(tables_dir / "documents.parquet"))
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(tables_dir / "labels.parquet")
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    rows = [
        *(CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS).items(),
        *EDGE_CASE_DOCUMENTS,
        (300, generate_text(300, 100_000)),
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in range(125)]
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, tables_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def changes(before: list, after: list) -> dict:
    """Map the ID of each document a stage changed to its new text, or to "gone" if dropped."""
    texts = {row.doc_id: row.text for row in after}
    return {
        row.doc_id: texts.get(row.doc_id, "gone") for row in set(before) - set(after)
    }


def test_each_stage_changes_only_targeted_documents(outputs):
    input_rows, non_toxic, line_deduped, doc_deduped, passage_deduped, _ = (
        outputs.values()
    )
    assert changes(input_rows, non_toxic) == dict.fromkeys(TOXIC_TEXTS, "gone")
    assert changes(non_toxic, line_deduped) == {200: "A line of its own", 201: "gone"}
    assert changes(line_deduped, doc_deduped) == {202: "gone"}
    assert len(doc_deduped) == len(set(doc_deduped)) == len(line_deduped) - 2
    assert changes(doc_deduped, passage_deduped) == {203: "1", 204: "2", 205: "gone"}


def test_stages_preserve_columns_and_update_n_chars(outputs):
    for rows in list(outputs.values())[:-1]:
        assert rows[0].__fields__ == outputs["input"][0].__fields__
        assert all(set(row[5:]) == {"theirs"} for row in rows)
        assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_every_remaining_document_is_packed(outputs):
    packed_ids = [row.doc_id for row in outputs["best_fit_packing"] if row.piece == 0]
    deduped_ids = [row.doc_id for row in outputs["suffix_array_dedup"]]
    assert sorted(packed_ids, key=repr) == sorted(deduped_ids, key=repr)


def test_removes_duplicate_passages_over_50_words_regardless_of_byte_length(spark):
    rng = random.Random(0)
    over_limit, at_limit = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 50)
    )
    cases = [
        (1, f"One {over_limit} two", "One  two"),
        (2, f"First line\nÉh «{over_limit}», three", "First line\nÉh «», three"),
        (3, over_limit, None),
        (4, f"Four {at_limit} six", f"Four {at_limit} six"),
        (5, f"Your {at_limit} seven", f"Your {at_limit} seven"),
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string", [case[:2] for case in cases]
    )
    deduped_df = corpus_pipeline.dedup_passages(spark, docs_df, "")
    assert dict(deduped_df.collect()) == {
        doc_id: text for doc_id, _, text in cases if text
    }


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
