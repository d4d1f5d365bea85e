import random
from itertools import pairwise

import numpy as np

from offerpath.operators import chains, graph
from offerpath.operators.values import FitSettings
from tests.support import MODEL_SCHEMA, PROBABILITIES_SCHEMA, assert_rows, create_df


def test_offer_chains_match_reference_traversal_from_each_premise(spark):
    rng = random.Random(8)
    nodes = [str(node_id) for node_id in rng.sample(range(1000), 200)]
    offers = dict(pairwise([*nodes[:140], nodes[70]]))
    offers |= dict(pairwise(nodes[140:170]))
    offers |= {node: rng.choice(nodes) for node in nodes[170:]} | {
        "": "",
        "to self": "",
    }

    def traverse(premise):
        visited, current = [], premise
        while current in offers and current not in visited:
            visited.append(current)
            current = offers[current]
        if current not in offers:
            return premise, "dead_end", current, 0, len(visited)
        cycle = visited[visited.index(current) :]
        return premise, "loop", min(cycle), len(cycle), visited.index(current)

    model_df = create_df(
        spark,
        MODEL_SCHEMA,
        [(premise, offer, 1.0) for premise, offer in offers.items()],
    )
    assert_rows(graph.follow_best_offers(model_df), map(traverse, offers))


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"link{i:04d}" for i in range(600)]
    star = ["hub", "", *(f"ray{i}" for i in range(50))]
    edges = [edge[:: 1 if n % 3 else -1] for n, edge in enumerate(pairwise(chain))]
    edges += [(leaf, "hub") for leaf in star[1:]] * 2
    components = [chain, star, ["alone"]]
    result_df = graph.group_connected_items(
        create_df(
            spark,
            "itemid string",
            [(item,) for component in components for item in component] * 2,
        ),
        create_df(spark, "antecedent string, consequent string", edges),
    )
    assert_rows(
        result_df,
        [
            (item, min(component), len(component))
            for component in components
            for item in component
        ],
    )


def test_stationary_distribution_satisfies_balance_equations(spark):
    edges = [
        (0, 1, 0.75),
        (0, 2, 0.25),
        (1, 0, 0.5),
        (1, 3, 0.5),
        (3, 4, 1.0),
        (4, 3, 1.0),
    ]
    edges += [(5, 0, 1.0)]
    transition_matrix = np.zeros((6, 6))
    for src, dst, probability in edges:
        transition_matrix[src, dst] = 0.85 * probability
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / 6
    expected = np.linalg.matrix_power(transition_matrix, 1024)[0]
    transitions_df = create_df(
        spark, PROBABILITIES_SCHEMA, [(str(a), str(b), p) for a, b, p in edges]
    )
    assert_rows(
        chains.stationary_distribution(transitions_df), zip("012345", expected.tolist())
    )


def test_expected_values_on_chain_with_two_terminal_states(spark):
    edges = [
        ("A", "A", 0.5),
        ("A", "#END#", 0.25),
        ("A", "last", 0.25),
        ("#END#", "A", 1.0),
    ]
    transitions_df = create_df(spark, PROBABILITIES_SCHEMA, edges)
    assert_rows(
        chains.remaining_items(transitions_df, max_moves=2),
        [("A", 0.75, 0.75 + 0.5 * 0.75)],
    )
    expected = [("A", 1 + 0.5 * 0.75), ("#END#", 1.5), ("last", 0.0)]
    assert_rows(
        chains.expected_values(transitions_df, settings=FitSettings(depth=2)), expected
    )
