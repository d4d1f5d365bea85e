import random

import pytest
from pyspark.sql.functions import xxhash64

from offerpath.llm import queries
from offerpath.llm.lines import drop_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import assert_rows, get_tables_dir


def is_within_edit_distance(left: str, right: str, edits: int) -> bool:
    if left == right or not edits or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if prefix_len is None:
        return True
    steps = ((1, 1), (0, 1), (1, 0))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], edits - 1
        )
        for a, b in steps
    )


def reference_dedup(rows: list[tuple], edits: int, least: int) -> list[tuple]:
    """Deduplicate lines by brute force, keeping the first occurrence. ``rows`` must be sorted."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        lines = text.split("\n") if text is not None else []
        kept_lines = []
        for line in lines:
            candidates = (
                other for other in seen if min(len(line), len(other)) >= least
            )
            if not line.encode().strip():
                kept_lines.append(line)
                continue
            if line not in seen and not any(
                is_within_edit_distance(line, other, edits) for other in candidates
            ):
                kept_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            text and "\n".join(kept_lines),
        )
    return [results[row] for row in rows]


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        pos = rng.choice([0, len(line), *(rng.randint(0, len(line)) for _ in range(6))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def generate_edited_lines(base_lines: list[str], count: int, rng: random.Random) -> str:
    return "\n".join(
        apply_random_edits(rng.choice(base_lines), rng) for _ in range(count)
    )


def assert_matches_reference(spark, rows: list[tuple], edits: int, least: int) -> None:
    docs_df = documents(spark, rows)
    sorted_rows = (
        docs_df.select("doc_id", "text").orderBy("doc_id", xxhash64("text")).collect()
    )
    deduped_df = drop_duplicate_lines(docs_df.repartition(3), edits, least)
    expected = reference_dedup([tuple(row) for row in sorted_rows], edits, least)
    result_df = deduped_df.select(
        "doc_id", "n_lines", "n_removed", "text", "line", "text_hash"
    )
    assert_rows(result_df, [(*row, "theirs", "theirs") for row in expected])


def test_detects_single_edit_duplicates_at_any_position_and_line_length(spark):
    rng = random.Random(1)
    base_lines = [
        generate_text(size, size)[:size]
        for size in [*range(1, 45), 63, 64, 65, 257, 600, 4099]
    ]
    base_lines += ["a" * 70, "ab" * 50]
    rows = [
        (doc_id, generate_edited_lines(base_lines, 6, rng)) for doc_id in range(120)
    ]
    long_line = generate_text(0, 30_000)
    rows += [
        (200, long_line),
        (201, long_line[:99_999] + long_line[100_000:]),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_matches_reference(spark, rows, edits=1, least=4)


@pytest.mark.parametrize("edits", [0, 2])
def test_matches_reference_for_other_edit_distances(spark, edits):
    rng = random.Random(edits)
    base_lines = [generate_text(size, size)[:size] for size in range(1, 20)]
    rows = [(doc_id, generate_edited_lines(base_lines, 3, rng)) for doc_id in range(40)]
    assert_matches_reference(spark, rows, edits, least=1)


def test_keeps_only_first_line_of_large_near_duplicate_group(spark):
    rows = [
        (doc_id, f"You are visitor {chr(0x4E00 + doc_id)} of this page")
        for doc_id in range(3000)
    ]
    deduped_df = drop_duplicate_lines(documents(spark, rows))
    assert_rows(deduped_df.where("text != ''").select("doc_id", "text"), rows[:1])


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_line_dedup_query_matches_reference(spark):
    expected = reference_dedup(
        sorted(load_fixture_rows("documents", "doc_id", "text", scale="sf0.001")), 1, 10
    )
    assert_rows(queries.line_dedup(spark, get_tables_dir("sf0.001")), expected)
