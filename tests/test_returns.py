import random
from collections import defaultdict
from itertools import pairwise
from statistics import mean, stdev

import pytest

from offerpath.operators.returns import compute_observed_returns, with_returns
from offerpath.operators.values import FitSettings
from tests.support import NAN, assert_rows, create_df, create_log_df


def compute_discounted_return(rewards: list[float]) -> float:
    return sum((0.5**step * reward for step, reward in enumerate(rewards)), 0.0)


def test_observed_returns_match_brute_force(spark, any_blocks):
    rng = random.Random(0)
    transactions = {
        "guest": rng.choices("ABCD", k=150),
        None: "AABBA",
        "t": "XY",
        "alone": "A",
    }
    finite_rewards = {"A": 3.0, "B": -2.0}
    returns = defaultdict(list)
    for items in transactions.values():
        transitions = [(a, b) for a, b in pairwise(items) if a != b]
        for i, transition in enumerate(transitions):
            returns[transition].append(
                compute_discounted_return(
                    [finite_rewards.get(b, 1.0) for _, b in transitions[i : i + 10]]
                )
            )
    expected = [
        (
            *transition,
            len(samples),
            mean(samples),
            stdev(samples) / len(samples) ** 0.5 if samples[1:] else None,
        )
        for transition, samples in returns.items()
    ]
    assert_rows(
        compute_observed_returns(
            create_log_df(spark, transactions), finite_rewards | {"C": NAN}
        ),
        expected,
    )


@pytest.mark.parametrize(("depth", "stretch_moves"), [(10, 3), (4, 7), (0, 2)])
def test_returns_span_chunk_boundaries(spark, depth, stretch_moves):
    rewards = [float(i * i % 11) for i in range(40)]
    rows = [(None, i + 1, reward) for i, reward in enumerate(rewards)]
    transitions = create_df(
        spark, "transactid string, move_no bigint, reward double", rows
    )
    expected = [
        (*row, compute_discounted_return(rewards[i : i + depth]))
        for i, row in enumerate(rows)
    ]
    assert_rows(
        with_returns(transitions, FitSettings(depth=depth), stretch_moves), expected
    )
