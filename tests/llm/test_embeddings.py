import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from offerpath.llm import queries
from offerpath.llm.embeddings import LshTables, group_similar_vectors
from tests.llm.corpus import (
    compute_component_ids,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import INFINITY, NAN, assert_rows, create_df, get_tables_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalise_vector(vector: list | None) -> np.ndarray:
    is_valid = (
        vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    )
    return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = [normalise_vector(vector) for _, vector in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    assignments = enumerate(zip(ids, compute_component_ids(ids, edges)))
    return [
        (vec_id, degrees[node], group_id, vec_id == group_id)
        for node, (vec_id, group_id) in assignments
    ]


@pytest.mark.parametrize("vectors", [100, 10**6])
def test_lsh_meets_target_miss_rate_at_similarity_threshold(vectors):
    bases, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((2000, 64, 2)))
    left = bases[:, :, 0]
    right = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    lsh = LshTables.planned(vectors, 0.95, miss_rate=0.02)
    assert (lsh.buckets(left) == lsh.buckets(right)).any(axis=1).mean() > 0.965
    assert (
        lsh.buckets(left) == lsh.buckets(bases[:, :, 1])
    ).mean() < 0.2 / vectors + 1e-5


def test_groups_and_degrees_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 16))
    skewed_cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(8, size=150)])
    vectors = (centres[skewed_cluster_ids] + rng.normal(0, 0.25, (300, 16))).tolist()
    vectors += [vectors[0]] * 30 + [[value * 1e200 for value in vectors[1]]]
    vectors += [[1, 2], [2, 4], [1, 2, 0]]
    vectors += [None, [], [0.0] * 16, [NAN, 1], [INFINITY, 1], [1, 2, None]] * 2
    rows = [
        *zip(rng.permutation(999).tolist(), vectors),
        (None, vectors[2]),
        (None, [-5.0]),
    ]
    rows += [rows[3], (None, None)]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    result_df = group_similar_vectors(vectors_df, block_rows=8, miss_rate=1e-7)
    assert_rows(result_df, reference_groups(rows))


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(create_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_embedding_dedup_query_matches_reference(spark):
    expected = reference_groups(load_fixture_rows("embeddings", "vec_id", "embedding"))
    assert_rows(queries.embedding_dedup(spark, get_tables_dir("sf0.01")), expected)
