"""Model logged customer transitions as a Markov chain and compute expected outcomes."""

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit

from offerpath.checks import InputError
from offerpath.operators.iteration import Edges, repeat
from offerpath.operators.joins import lookup
from offerpath.operators.propagation import LinkedStates, cached, side_by_side
from offerpath.operators.rewards import Rewards
from offerpath.operators.transitions import END_MARKER, PAIR
from offerpath.operators.values import DEFAULT_SETTINGS, FitSettings, materialise_edges
from offerpath.workspace import materialise, release

_SWEEPS_PER_ESTIMATE = 4
_ESTIMATE_HISTORY_SIZE = 8
_MAX_ESTIMATES = 500

# Anderson mixing can stall, so use it only when the residual is below this fraction of its
# previous minimum.
_PROGRESS_RATIO = 0.8


def _all_states(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array(*PAIR)).alias("state")).distinct()


def expected_values(
    probabilities: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the expected discounted reward from each ``state``, as ``value``.

    Unlike an action value, this averages over the next transitions instead of taking the best one.
    """
    edges = materialise_edges(
        probabilities, rewards, settings.default_reward, keep=["probability"]
    )
    discounted_value = float(settings.discount) * coalesce("value", lit(0.0))

    def sweep(values: DataFrame) -> DataFrame:
        return (
            edges.with_states(values)
            .groupBy(col("antecedent").alias("state"))
            .agg(
                F.sum(col("gain") + col("probability") * discounted_value).alias(
                    "value"
                )
            )
        )

    states = _all_states(edges.rows)
    values = repeat(sweep, states.withColumn("value", lit(0.0)), settings.depth)
    return lookup(states, values, ["state"]).withColumn(
        "value", coalesce("value", lit(0.0))
    )


def remaining_items(probabilities: DataFrame, max_moves: int = 10) -> DataFrame:
    """Compute ``end_chance`` and ``expected_items`` per ``state`` within ``max_moves`` transitions.

    A transaction ends at the end marker or at an item with no outgoing transitions.
    """
    item_transitions = probabilities.where(col("antecedent") != END_MARKER)
    edges = Edges(materialise(item_transitions.select(*PAIR, "probability")))
    end_probability = coalesce("end_chance", lit(1.0))
    next_is_item = (col("consequent") != END_MARKER).cast("double")
    item_count = next_is_item + coalesce("expected_items", lit(0.0))

    def expectation(outcome: Column, upper_bound: float) -> Column:
        # Clamp the sum so that floating-point error cannot push it above the outcome's range.
        return least(F.sum(col("probability") * outcome), lit(float(upper_bound)))

    def sweep(estimates: DataFrame) -> DataFrame:
        return (
            edges.with_states(estimates)
            .groupBy(col("antecedent").alias("state"))
            .agg(
                expectation(end_probability, 1).alias("end_chance"),
                expectation(item_count, max_moves).alias("expected_items"),
            )
        )

    states = edges.rows.select(col("antecedent").alias("state")).distinct()
    initial_estimates = states.withColumns(
        {"end_chance": lit(0.0), "expected_items": lit(0.0)}
    )
    return repeat(sweep, initial_estimates, max_moves)


def stationary_distribution(
    probabilities: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the stationary probability (``share``) of each ``state`` to a relative ``tolerance``.

    As in PageRank, customers follow a transition with probability ``damping``. Otherwise, or when
    there are no outgoing transitions, they restart at a random state. Shares are proportional to
    the expected visit counts given one start in every state: visits = 1 + damping * (P' visits).

    Small closed classes of items make plain iteration converge slowly, so each new estimate
    combines the last few to cancel their errors (Anderson acceleration). This saves up to half the
    sweeps.
    """
    if not 0 <= damping < 1:
        raise InputError("The chance to follow a move must be from 0 to below 1")
    transitions = materialise(probabilities.select(*PAIR, "probability"))
    states = materialise(_all_states(transitions).dropna())
    edges = transitions.where(
        " AND ".join(f"{name} IS NOT NULL" for name in transitions.columns)
    )
    graph = LinkedStates(states, edges.toDF("source", "target", "weight"))
    estimates, residuals = [], []
    weights, min_residual_norm = [], 1.0
    try:
        for _ in range(_MAX_ESTIMATES):
            estimate, residual = _next_estimate(graph, estimates, weights, damping)
            estimates.insert(0, cached(estimate))
            residuals.insert(0, cached(residual))
            residual_norm, total, gram = _compute_convergence_stats(
                estimate, residuals[:_ESTIMATE_HISTORY_SIZE]
            )
            if residual_norm <= tolerance:
                visits = graph.rows(side_by_side(graph.blocks, estimate))
                share = col("values")[0] / total
                return materialise(visits.select("state", share.alias("share")))
            if len(estimates) > _ESTIMATE_HISTORY_SIZE:
                estimates.pop().unpersist()
                residuals.pop().unpersist()
            weights = (
                _mixing_weights(gram)
                if residual_norm < _PROGRESS_RATIO * min_residual_norm
                else [1.0]
            )
            min_residual_norm = min(min_residual_norm, residual_norm)
    finally:
        for rdd in (graph.blocks, *estimates, *residuals):
            rdd.unpersist()
        release(transitions, states)
    raise InputError(f"The shares did not settle to a tolerance of {tolerance}")


def _next_estimate(
    graph: LinkedStates, estimates: list[RDD], weights: list[float], damping: float
) -> tuple[RDD, RDD]:
    """Run sweeps from a weighted sum of ``estimates``; return the new visit counts and residual."""

    def mix_estimates(history: list[np.ndarray], size: int) -> np.ndarray:
        if not history:
            return np.full((size, 1), 1 / (1 - damping))
        return sum(weight * visits for weight, visits in zip(weights, history))

    recent_estimates = estimates[: len(weights)]
    block_visits = side_by_side(graph.blocks, *recent_estimates).map(
        lambda row: (row[0], mix_estimates(row[1:], len(row[0].states)))
    )
    for _ in range(_SWEEPS_PER_ESTIMATE):
        block_visits = graph.arrivals(block_visits).mapValues(
            lambda inflow: 1.0 + damping * inflow
        )
    estimate = block_visits.map(lambda pair: pair[1], True)
    zipped = side_by_side(estimate, *recent_estimates)
    return estimate, zipped.map(
        lambda row: row[0] - mix_estimates(row[1:], len(row[0])), True
    )


def _compute_convergence_stats(
    estimate: RDD, residuals: list[RDD]
) -> tuple[float, float, np.ndarray]:
    """Return the estimate's maximum relative residual, its sum, and the residuals' Gram matrix."""

    def compute_block_stats(vectors: list[np.ndarray]) -> tuple:
        relative = np.hstack(vectors[1:]) / vectors[0]
        return np.abs(relative[:, 0]).max(), vectors[0].sum(), relative.T @ relative

    block_stats = side_by_side(estimate, *residuals).map(compute_block_stats).collect()
    maxima, totals, gram_matrices = zip(
        (0.0, 0.0, np.zeros((len(residuals),) * 2)), *block_stats
    )
    return float(np.max(maxima)), float(sum(totals)), sum(gram_matrices)


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram))
    scaled = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
