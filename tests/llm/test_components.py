import random

import numpy as np

from offerpath.llm.components import connected_components, build_star_edges
from tests.llm.corpus import find_component_roots
from tests.support import assert_rows, create_df


def reference_star_edges(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_star_edges_preserve_components_of_random_graphs():
    for seed in range(100):
        endpoints = np.random.default_rng(seed).integers(-30, 30, (2, seed))
        assert list(zip(*build_star_edges(*endpoints))) == reference_star_edges(
            list(zip(*endpoints.tolist()))
        )


def test_finds_components_spanning_multiple_blocks(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_block=80
    )
    assert_rows(result_df, reference_star_edges(edges))
