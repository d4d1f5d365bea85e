import random
from functools import cache

import pytest

from offerpath.checks import InputError
from offerpath.operators import planning, values
from offerpath.operators.values import FitSettings
from offerpath.plans.training import fit_log
from tests.support import (
    INFINITY,
    NAN,
    PROBABILITIES_SCHEMA,
    REWARDS_SCHEMA,
    assert_rows,
    create_df,
    create_log_df,
)

DEPTH_4 = FitSettings(depth=4)
CYCLE_EDGES = [("A", "B", 1.0), ("B", "A", 1.0)]

# A small graph with hand-computed values: (antecedent, consequent, probability, value at depth 4).
WORKED_EXAMPLE_EDGES = [
    ("A", "B", 0.5, 7.99995),
    ("A", "C", 0.35, 6.875),
    ("A", "D", 0.15, 5.15),
    ("B", "D", 0.9999, 5.9999),
    ("B", "E", 0.0001, 0.001),
    ("C", "F", 1.0, 3.375),
    ("D", "E", 1.0, 10.0),
    ("F", "G", 1.0, 2.75),
    ("G", "H", 1.0, 3.5),
    ("H", "I", 1.0, 1.0),
]
WORKED_EXAMPLE_REWARDS = {
    "A": 5,
    "B": 10,
    "C": 15,
    "D": 1,
    "E": 10,
    "F": 2,
    "G": 1,
    "H": 3,
    "I": 1,
}


@pytest.fixture
def worked(spark):
    return create_df(
        spark, PROBABILITIES_SCHEMA, [row[:3] for row in WORKED_EXAMPLE_EDGES]
    )


def generate_random_edges(rng):
    pairs = [(a, b) for a in "ABCDE" for b in "ABCDEFG" if rng.random() < 0.4]
    return [(a, b, rng.random()) for a, b in pairs]


def compute_values_recursively(edges, rewards, settings):
    """Return each edge's maximum total discounted reward over all paths that start with it."""

    @cache
    def compute_value(item, probability, depth):
        if depth >= settings.depth:
            return 0.0
        successor_values = [
            compute_value(b, p, depth + 1) for a, b, p in edges if a == item
        ]
        discounted_reward = (
            probability
            * settings.discount**depth
            * rewards.get(item, settings.default_reward)
        )
        return discounted_reward + max(successor_values, default=0.0)

    return [(a, b, compute_value(b, p, 0)) for a, b, p in edges]


def test_action_values_match_worked_example(worked, any_blocks):
    model_df = values.action_values(worked, WORKED_EXAMPLE_REWARDS, DEPTH_4)
    assert_rows(model_df, [(a, b, value) for a, b, _, value in WORKED_EXAMPLE_EDGES])


@pytest.mark.parametrize("fit", [FitSettings(0.9, 7, -0.5), FitSettings(1.5, 2, 0.0)])
def test_action_values_match_recursive_reference_on_random_graphs(spark, fit):
    rng = random.Random(4)
    rewards = {"A": -3.0, "B": 0.0, "C": 12.5, "F": -1.0}
    graphs = {name: generate_random_edges(rng) for name in [None, *map(str, range(30))]}
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_df(spark, f"graph string, {PROBABILITIES_SCHEMA}", rows)
    expected = [
        (name, *row)
        for name, edges in graphs.items()
        for row in compute_values_recursively(edges, rewards, fit)
    ]
    assert_rows(values.action_values(edges_df, rewards, fit, by=["graph"]), expected)


@pytest.mark.parametrize(
    "depth, value", [(-1, 0.0), (0, 0.0), (1, 1.0), (10, 1.998046875)]
)
def test_cycle_terminates_only_at_depth_limit(spark, depth, value):
    model_df = values.action_values(
        create_df(spark, PROBABILITIES_SCHEMA, CYCLE_EDGES),
        None,
        FitSettings(depth=depth),
    )
    assert_rows(model_df, [("A", "B", value), ("B", "A", value)])


def test_end_marker_receives_default_reward(spark):
    model_df = fit_log(
        create_log_df(spark, {"first": "AABC", "second": "ABD"}), mark_ending=True
    )
    unit_value_rows = [
        ("B", "C", 1.0),
        ("B", "D", 1.0),
        ("C", "#END#", 1.0),
        ("D", "#END#", 1.0),
    ]
    assert_rows(model_df, [("A", "B", 1.5), *unit_value_rows])


def test_default_reward_replaces_only_missing_or_non_finite_rewards(spark):
    reward_rows = [
        ("low", -2.0),
        ("zero", 0.0),
        ("null", None),
        ("nan", NAN),
        ("huge", INFINITY),
    ]
    edges = [
        ("S", item, 0.5) for item in ["unlisted", *(state for state, _ in reward_rows)]
    ]
    gains_df = values.with_expected_rewards(
        create_df(spark, PROBABILITIES_SCHEMA, edges),
        create_df(spark, REWARDS_SCHEMA, reward_rows),
    )
    defaulted_rows = [(item, 0.5, True) for item in ("unlisted", "null", "nan", "huge")]
    assert_rows(
        gains_df.select("consequent", "gain", "defaulted"),
        [("low", -1.0, False), ("zero", 0.0, False), *defaulted_rows],
    )


def test_rejects_duplicate_reward_states(spark, worked):
    with pytest.raises(InputError, match="state 'B' is listed 2 times"):
        values.with_expected_rewards(
            worked, create_df(spark, REWARDS_SCHEMA, [("B", 1.0), ("B", None)])
        )


def test_scores_valid_candidates_and_reports_unscorable_ones(spark, worked):
    scored_rows = [
        ("F", 1.0, 0, 3.375),
        ("F", 1.0, 3, 0.25),
        ("F", 1.0, 4, 0.0),
        ("F", -2.0, 2, -0.875),
        ("unknown", 0.5, 1, 0.25),
    ]
    unscorable_rows = [
        (None, 1.0, 0, "no_state"),
        ("F", None, 0, "no_probability"),
        ("F", NAN, 9, "probability_not_finite"),
        ("F", 1.0, None, "no_depth"),
        ("F", 1.0, -1, "negative_depth"),
    ]
    rows = [row[:3] for row in scored_rows + unscorable_rows]
    candidates_df = create_df(
        spark, "state string, probability double, depth int", rows
    )
    result_df = planning.score_candidates(
        candidates_df, worked, WORKED_EXAMPLE_REWARDS, DEPTH_4
    )
    assert_rows(result_df, scored_rows + [(*row[:3], None) for row in unscorable_rows])
    assert_rows(planning.unscorable_candidates(candidates_df), unscorable_rows)


def test_best_path_stops_at_terminal_state(worked):
    paths_df = planning.trace_best_paths(worked, WORKED_EXAMPLE_REWARDS, DEPTH_4)
    expected = [("A", 1, "B", 5.0), ("A", 2, "D", 0.49995), ("A", 3, "E", 2.5)]
    assert_rows(paths_df.where("start_state = 'A'"), expected)


def test_converged_values_account_for_delayed_rewards(spark):
    # The branches have near-equal returns until a reward beyond the depth at which edges are pruned.
    edges = [
        *CYCLE_EDGES,
        ("fork", "x0", 0.5),
        ("fork", "y0", 0.5),
        ("start", "fork", 1.0),
    ]
    edges += [
        (f"{branch}{n}", f"{branch}{n + 1}", 1.0) for branch in "xy" for n in range(9)
    ]
    rewards = {"x1": 1.0001, "y9": 40.0}
    fit_result = values.fit_until_converged(
        create_df(spark, PROBABILITIES_SCHEMA, edges), rewards, discount=0.25
    )
    assert_rows(
        fit_result.model,
        compute_values_recursively(edges, rewards, FitSettings(0.25, 60)),
    )
    assert fit_result.sweeps > 10 and fit_result.last_change < 1e-11


def test_convergence_requires_discount_below_one(worked):
    with pytest.raises(InputError, match="discount"):
        values.fit_until_converged(worked, discount=1.0)
