import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from offerpath.llm import queries
from offerpath.llm.hamming import MultiIndex
from offerpath.llm.minhash import (
    drop_near_duplicates,
    group_near_duplicates,
    choose_index,
)
from offerpath.llm.shingles import Shingling
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    compute_component_ids,
    documents,
    load_fixture_rows,
    generate_text,
    find_component_roots,
)
from tests.support import assert_rows, create_df, get_tables_dir


def shingles(text: str | None) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4)) if words
    }


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    assignments = zip(ids, shingle_sets, compute_component_ids(ids, edges))
    return [
        (doc_id, len(shingle_set), group_id, doc_id == group_id)
        for doc_id, shingle_set, group_id in assignments
    ]


@pytest.mark.parametrize(
    ("chunk_errors", "symbol_type"), [(1, np.uint16), (2, np.uint8)]
)
def test_index_links_exactly_the_pairs_within_max_hamming_distance(
    spark, chunk_errors, symbol_type
):
    index = MultiIndex(20, np.dtype(symbol_type), 5, chunk_errors, block_rows=4)
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 3 * chunk_errors, (120, 20)).astype(symbol_type)
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    signatures_df = create_df(spark, "node bigint, signature binary", rows)
    members_df = index.members(signatures_df).withColumn(
        "root", greatest("node", lit(60))
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if b > 60 and (signatures[a] != signatures[b]).sum() <= index.max_distance
    ]
    roots = find_component_roots(
        {node for pair in expected_pairs for node in pair}, expected_pairs
    )
    assert len(set(roots.values())) > 5
    assert_rows(index.neighbourhoods(members_df, signatures_df), roots.items())


def test_near_duplicates_are_not_bucketed_under_every_shared_key(spark):
    rng = np.random.default_rng(0)
    signatures = np.tile(rng.integers(2**16, size=160, dtype=np.uint16), (300, 1))
    mutation_mask = rng.random(signatures.shape) < 0.1
    signatures[mutation_mask] = rng.integers(2**16, size=mutation_mask.sum())
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    members_df = choose_index(Shingling()).members(
        create_df(spark, "node bigint, signature binary", rows)
    )
    assert members_df.select("node").distinct().count() == 300
    assert members_df.count() < 10 * 300


def test_default_index_matches_documented_parameters():
    index = choose_index(Shingling())
    assert (index.chunks, index.chunk_errors, index.max_distance) == (32, 1, 63)


def test_groups_match_brute_force_near_jaccard_threshold(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[start : start + 74]) for start in (0, 10, 20, 31, 41)]
    for seed in range(3):
        base_words = generate_text(seed, 100).split()
        for variant in range(40):
            edit_positions = rng.sample(range(100), rng.randint(0, 3))
            texts.append(
                " ".join(
                    f"x{variant}" if pos in edit_positions else w
                    for pos, w in enumerate(base_words)
                )
            )
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        generate_text(9, 50_000),
        generate_text(9, 49_000),
    ]
    rows = [*zip(rng.sample(range(500), len(texts)), texts), *EDGE_CASE_DOCUMENTS]
    small_block_index = choose_index(Shingling(), block_rows=4)
    result_df = group_near_duplicates(documents(spark, rows), index=small_block_index)
    assert_rows(result_df, reference_groups(rows))


def test_keeps_exactly_one_row_per_group(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (5, generate_text(1, 99)), (3, generate_text(1, 100))]
    rows += [(None, generate_text(1, 100)), (900, None)]
    deduped_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text", "node"
    )
    assert_rows(
        deduped_df,
        [
            (*row, "theirs")
            for row in {*EDGE_CASE_DOCUMENTS, (3, generate_text(1, 100))}
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_dedup_query_matches_reference(spark):
    expected = reference_groups(
        load_fixture_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert_rows(queries.minhash_dedup(spark, get_tables_dir("sf0.001")), expected)
