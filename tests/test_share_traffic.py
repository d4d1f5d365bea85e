"""Test that stationary distribution iterations shuffle state values rather than transitions."""

import numpy as np

from offerpath.operators.chains import stationary_distribution
from tests.support import (
    PROBABILITIES_SCHEMA,
    ShuffleBytesCounter,
    assert_rows,
    create_df,
    settings,
)


def test_transitions_are_not_reshuffled_each_iteration(spark):
    rng, num_states = np.random.default_rng(0), 400
    transition_matrix = np.zeros((num_states, num_states))
    for row in transition_matrix[2:-1]:
        row[rng.choice(num_states, 128, replace=False)] = 1 / 128
    transition_matrix[0, 1] = transition_matrix[1, 0] = 1
    transitions = [
        (str(a), str(b), transition_matrix[a, b])
        for a, b in zip(*transition_matrix.nonzero())
    ]
    visits = np.linalg.solve(
        np.eye(num_states) - 0.85 * transition_matrix.T, np.ones(num_states)
    )

    shuffle_counter = ShuffleBytesCounter(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        distribution = stationary_distribution(
            create_df(spark, PROBABILITIES_SCHEMA, transitions)
        ).collect()
    assert_rows(
        distribution, zip(map(str, range(num_states)), (visits / visits.sum()).tolist())
    )
    assert shuffle_counter.shuffled_bytes() < 35 * len(transitions)


def test_empty_input_returns_empty_distribution(spark):
    assert_rows(stationary_distribution(create_df(spark, PROBABILITIES_SCHEMA, [])), [])
