"""Action values: the value of offering item b after item a, with multi-step lookahead.

With transition probabilities P, rewards r and Q[0] = 0::

    Q[n](a, b) = P(a, b) * r(b) + discount * max over c of Q[n-1](b, c)

The maximum is 0 if b has no outgoing transitions, and is added even if negative. A probability
weights only its own step's reward, and paths may revisit items. The maximum depends only on b, so
each depth level is one value iteration *sweep*: a join of the edges with one value per state, then
an aggregation with a map-side combine. The graph is never collected or force-broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType, StringType

from offerpath.checks import InputError, require_columns
from offerpath.operators.iteration import SWEEPS_PER_PLAN, Edges
from offerpath.operators.joins import lookup
from offerpath.operators.rewards import DEFAULT_REWARD, Rewards, with_rewards
from offerpath.workspace import materialise, replace_materialised

PROBABILITY_COLUMNS = {
    "antecedent": StringType,
    "consequent": StringType,
    "probability": NumericType,
}

# `fit_until_converged` prunes suboptimal edges once the initial error has shrunk by this factor.
_ELIMINATION_PRECISION = 1e-3


@dataclass(frozen=True)
class FitSettings:
    """Fit parameters. ``depth`` is the maximum path length, including the scored transition."""

    discount: float = 0.5
    depth: int = 10
    default_reward: float = DEFAULT_REWARD


DEFAULT_SETTINGS = FitSettings()


class Horizon(NamedTuple):
    """The discount factor and lookahead depth used to compute state values."""

    discount: float
    depth: int


def with_expected_rewards(
    probabilities: DataFrame,
    rewards: Rewards = None,
    default_reward: float = DEFAULT_REWARD,
) -> DataFrame:
    """Add ``reward``, ``defaulted`` and ``gain`` (the reward times the transition probability)."""
    require_columns(
        probabilities.schema, PROBABILITY_COLUMNS, "the transition probabilities"
    )
    transitions = with_rewards(probabilities, rewards, default_reward)
    return transitions.withColumn("gain", col("probability") * col("reward"))


def materialise_edges(
    probabilities: DataFrame,
    rewards: Rewards = None,
    default_reward: float = DEFAULT_REWARD,
    *,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    few_groups: bool = False,
) -> Edges:
    """Materialise the input to the sweeps: each pair with its ``gain`` and the ``keep`` columns."""
    gains = with_expected_rewards(probabilities, rewards, default_reward)
    edge_rows = materialise(
        gains.select(*by, "antecedent", "consequent", *keep, "gain")
    )
    return Edges(edge_rows, by=by, few_groups=few_groups)


def edge_value(joined_edges: DataFrame, name: str, discount: float) -> Column:
    """Return an edge's gain plus the discounted next-state value in ``name`` (0 if missing)."""
    next_value_sql = f"coalesce({name}, 0)" if name in joined_edges.columns else "0"
    return expr(f"gain + double('{float(discount)}') * {next_value_sql}")


def sweep(
    edges: Edges, best: DataFrame | None, discounts: Mapping[str, float]
) -> DataFrame:
    """Run one value iteration step per named column. Columns missing from ``best`` start at 0."""
    joined_edges = edges.with_states(best)
    values = {
        name: edge_value(joined_edges, name, discount)
        for name, discount in discounts.items()
    }
    return edges.highest(joined_edges, values)


def compute_state_values(
    edges: Edges, horizons: Mapping[str, Horizon]
) -> DataFrame | None:
    """Compute the maximum action value per ``state``, with one column per named horizon.

    All horizons share the sweeps of the deepest; shallower ones start later so that all finish
    together. Horizons of depth 0 get no column. Returns None if every horizon has depth 0.
    """
    best = checkpoint = None
    max_depth = max((horizon.depth for horizon in horizons.values()), default=0)
    for step in range(max_depth):
        if step and step % SWEEPS_PER_PLAN == 0:
            best = checkpoint = replace_materialised(checkpoint, best)
        active_discounts = {
            name: h.discount
            for name, h in horizons.items()
            if h.depth >= max_depth - step
        }
        best = sweep(edges, best, active_discounts)
    return best


def edges_to_model(joined_edges: DataFrame, discount: float) -> DataFrame:
    """Convert edges with their next-state value ``best`` to model rows, keeping extra columns."""
    return (
        joined_edges.withColumn("value", edge_value(joined_edges, "best", discount))
        .drop("gain", "best")
        .withColumnsRenamed({"antecedent": "premise", "consequent": "conclusion"})
    )


def action_values(
    probabilities: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
    *,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Fit a model: a row (``premise``, ``conclusion``, ``value``) per pair with a probability.

    Columns in ``by`` separate independent models; columns in ``keep`` are passed through.
    ``few_groups`` reduces shuffle size when a few models share most of their pairs.
    """
    edges = materialise_edges(
        probabilities,
        rewards,
        settings.default_reward,
        by=by,
        keep=keep,
        few_groups=few_groups,
    )
    best = compute_state_values(
        edges, {"best": Horizon(settings.discount, settings.depth - 1)}
    )
    model = edges_to_model(edges.with_states(best), settings.discount)
    return model if settings.depth > 0 else model.withColumn("value", lit(0.0))


class ConvergedFit(NamedTuple):
    """A fitted model, its sweep count and the largest state value change in the final sweep."""

    model: DataFrame
    sweeps: int
    last_change: float

    def summary(self) -> DataFrame:
        """Return ``sweeps`` and ``last_change`` as a single-row DataFrame."""
        metrics = self.model.sparkSession.range(1).select(*map(lit, self[1:]))
        return metrics.toDF("sweeps", "last_change")


def _prune_edges(edges: Edges, best: DataFrame, discount: float, error: float) -> Edges:
    """Keep the edges that could still be optimal, given state values accurate to ``error``."""
    scored_edges = edges.with_states(best)
    scored_edges = scored_edges.withColumn(
        "value", edge_value(scored_edges, "best", discount)
    )
    max_values = scored_edges.groupBy("antecedent").agg(F.max("value").alias("highest"))
    candidates = lookup(scored_edges, max_values, ["antecedent"]).where(
        col("value") >= col("highest") - 2 * error
    )
    return Edges(materialise(candidates.select(*edges.rows.columns)))


def fit_until_converged(
    probabilities: DataFrame,
    rewards: Rewards = None,
    discount: float = DEFAULT_SETTINGS.discount,
    default_reward: float = DEFAULT_REWARD,
    tolerance: float = 1e-12,
) -> ConvergedFit:
    """Fit without a depth limit, until every value is within ``tolerance`` of its fixed point.

    Once the values are approximately known, most edges are provably suboptimal and are excluded
    from the remaining sweeps (action elimination).
    """
    if not 0 <= discount < 1 or tolerance <= 0:
        raise InputError(
            "Convergence needs a discount from 0 to below 1 and a positive tolerance"
        )
    edges = active_edges = materialise_edges(probabilities, rewards, default_reward)
    # "earlier" lags "best" by one sweep, so computing their difference needs no extra join.
    best = sweep(edges, None, {"best": discount})
    num_sweeps = 1
    error, checkpoint = math.inf, None
    while error > tolerance:
        if active_edges is edges and discount**num_sweeps < _ELIMINATION_PRECISION:
            active_edges = _prune_edges(edges, best, discount, error)
        for _ in range(SWEEPS_PER_PLAN):
            best = sweep(active_edges, best, {"best": discount, "earlier": discount})
        best = checkpoint = replace_materialised(checkpoint, best)
        num_sweeps += SWEEPS_PER_PLAN
        max_change = (
            best.agg(F.max(F.abs(col("best") - col("earlier")))).first()[0] or 0.0
        )
        if not math.isfinite(max_change):
            raise InputError(
                "The values do not stay finite; check the probabilities and rewards"
            )
        # Each sweep scales the error by the discount, even if rounding keeps max_change above 0.
        error = min(
            max_change * discount / (1 - discount), error * discount**SWEEPS_PER_PLAN
        )
    model = edges_to_model(edges.with_states(best.drop("earlier")), discount)
    return ConvergedFit(model, num_sweeps, max_change)
