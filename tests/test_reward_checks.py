from unittest.mock import Mock

import pytest

from offerpath.checks import InputError
from offerpath.operators import planning, rewards
from offerpath.operators.values import FitSettings


def score_transition(spark, reward_rows: list[tuple[str, float]]) -> float:
    """Score a transition to ``a`` with probability 0.5, where ``b`` always follows ``a``."""
    candidates = spark.createDataFrame(
        [("a", 0.5, 0)], "state string, probability double, depth int"
    )
    edges = spark.createDataFrame(
        [("a", "b", 1.0)], "antecedent string, consequent string, probability double"
    )
    rewards_df = spark.createDataFrame(reward_rows, "state string, reward double")
    return (
        planning.score_candidates(candidates, edges, rewards_df, FitSettings(depth=2))
        .first()
        .value
    )


def test_score_candidates_validates_rewards_once(spark, monkeypatch):
    require_unique_spy = Mock(wraps=rewards.require_unique)
    monkeypatch.setattr(rewards, "require_unique", require_unique_spy)
    assert score_transition(spark, [("a", 4.0), ("b", 6.0)]) == 0.5 * 4.0 + 0.5 * 6.0
    assert require_unique_spy.call_count == 1


def test_score_candidates_rejects_multiple_rewards_per_state(spark):
    with pytest.raises(InputError):
        score_transition(spark, [("a", 4.0), ("a", 6.0)])
