"""Planning queries on the value function: candidate scoring, offer stability and path tracing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from offerpath.checks import InputError
from offerpath.functions.numbers import is_finite
from offerpath.operators.joins import lookup
from offerpath.operators.ranking import best_by
from offerpath.operators.rewards import Rewards, validate_rewards, with_rewards
from offerpath.operators.values import (
    DEFAULT_SETTINGS,
    FitSettings,
    Horizon,
    compute_state_values,
    edge_value,
    materialise_edges,
)
from offerpath.workspace import materialise


def _horizons_by_moves_made(settings: FitSettings) -> dict[str, Horizon]:
    """Return the remaining horizon after each step of a path."""
    return {
        f"after_{step}": Horizon(settings.discount, settings.depth - step)
        for step in range(1, settings.depth + 1)
    }


def unscorable_reason() -> Column:
    """Return the reason a candidate transition cannot be scored, or null if it is valid."""
    return (
        when(col("state").isNull(), "no_state")
        .when(col("probability").isNull(), "no_probability")
        .when(~is_finite(col("probability")), "probability_not_finite")
        .when(col("depth").isNull(), "no_depth")
        .when(col("depth") < 0, "negative_depth")
    )


def unscorable_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate transitions that cannot be scored, each with its ``reason``."""
    return candidates.withColumn("reason", unscorable_reason()).where(
        col("reason").isNotNull()
    )


def score_candidates(
    candidates: DataFrame,
    probabilities: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the ``value`` of entering ``state`` with ``probability`` after ``depth`` earlier steps.

    The transition need not have been observed. Its value is 0 at or beyond the depth limit, and
    null if it has an `unscorable_reason`.
    """
    rewards = validate_rewards(candidates.sparkSession, rewards)
    horizons = _horizons_by_moves_made(settings)
    state_values = compute_state_values(
        materialise_edges(probabilities, rewards, settings.default_reward), horizons
    )
    states = candidates.select("state").distinct()
    states = with_rewards(states, rewards, settings.default_reward, item="state")
    state_lookup = (
        states if state_values is None else states.join(state_values, "state", "left")
    )
    gain = col("probability") * col("reward")
    joined = lookup(candidates, state_lookup, ["state"]).withColumn("gain", gain)
    by_depth = array(
        *(edge_value(joined, name, settings.discount) for name in horizons)
    )
    value = (
        when(unscorable_reason().isNotNull(), None)
        .when(col("depth") >= settings.depth, 0.0)
        .otherwise(
            F.pow(float(settings.discount), "depth") * get(by_depth, col("depth"))
        )
    )
    return joined.select(*candidates.columns, value.alias("value"))


def _best_move_per_step(
    probabilities: DataFrame, rewards: Rewards, settings: FitSettings
) -> DataFrame:
    """Return each ``antecedent``'s best action per path step, as ``step_1``, ``step_2``, etc.

    An action is a struct with the ``consequent`` and its ``gain``. Later steps use a shorter
    horizon.
    """
    if settings.depth < 1:
        raise InputError("Choosing a move needs a depth of at least 1")
    edges = materialise_edges(probabilities, rewards, settings.default_reward)
    horizons = _horizons_by_moves_made(settings)
    joined_edges = edges.with_states(compute_state_values(edges, horizons))
    values = (
        edge_value(joined_edges, horizon, settings.discount) for horizon in horizons
    )
    best_actions = (best_by(value, "consequent", "gain") for value in values)
    return joined_edges.groupBy("antecedent").agg(
        *(
            action.alias(f"step_{step}")
            for step, action in enumerate(best_actions, start=1)
        )
    )


def offer_stability(
    probabilities: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count, for each ``depth``, the states whose best offer matches the one at the depth limit.

    Each level of depth costs a sweep; this shows the depth at which the offers converge.
    """
    depth_stats = (
        struct(
            lit(settings.depth - i).alias("depth"),
            count("*").alias("n_states"),
            expr(f"count_if(step_{i + 1}.consequent = step_1.consequent)").alias(
                "n_settled"
            ),
        )
        for i in range(settings.depth)
    )
    best_actions = _best_move_per_step(probabilities, rewards, settings)
    return best_actions.agg(array(*depth_stats).alias("tallies")).select(
        inline("tallies")
    )


def trace_best_paths(
    probabilities: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the optimal path from each state, with one row per ``start_state`` and ``step``.

    A step's ``contribution`` is its discounted gain, so a path's contributions sum to the state's
    optimal value. A path ends early only at an item with no outgoing transitions.
    """
    best_actions = materialise(_best_move_per_step(probabilities, rewards, settings))
    step_cols = best_actions.columns[1:]
    paths = best_actions.select(col("antecedent").alias("start_state"), step_cols[0])
    for prev_step, next_step in zip(step_cols, step_cols[1:]):
        frontier = paths.withColumn("antecedent", col(f"{prev_step}.consequent"))
        paths = lookup(
            frontier, best_actions.select("antecedent", next_step), ["antecedent"]
        )
    return (
        paths.select("start_state", posexplode(array(*step_cols)).alias("made", "move"))
        .where(col("move").isNotNull())
        .select(
            "start_state",
            (col("made") + 1).alias("step"),
            col("move.consequent").alias("item"),
            (F.pow(float(settings.discount), "made") * col("move.gain")).alias(
                "contribution"
            ),
        )
    )
