"""Monte Carlo action values: the discounted return observed after each logged transition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    stddev_samp,
)

from offerpath.checks import InputError
from offerpath.operators.rewards import Rewards, with_rewards
from offerpath.operators.transitions import build_numbered_transitions
from offerpath.operators.values import DEFAULT_SETTINGS, FitSettings


def with_returns(
    transitions: DataFrame,
    settings: FitSettings = DEFAULT_SETTINGS,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Add ``earned``: the discounted ``reward`` summed over ``depth`` steps, starting at each row.

    ``transitions`` comes from `build_numbered_transitions`. Steps past the end of a transaction
    contribute 0. Transactions are partitioned into chunks (``_stretch``) of ``chunk_size`` rows,
    each with a copy of the following rows that its last transition needs for lookahead.
    """
    if chunk_size < 1:
        raise InputError("A stretch needs at least one move")
    index = col("move_no") - 1
    owning_chunk = floor(index / chunk_size)
    first_chunk = floor(
        greatest(index - max(settings.depth - 1, 0), lit(0)) / chunk_size
    )
    window = Window.partitionBy("transactid", "_stretch").orderBy("move_no")
    discounted_rewards = (
        lead("reward", offset, 0.0).over(window) * float(settings.discount) ** offset
        for offset in range(settings.depth)
    )
    return (
        transitions.withColumn("_stretch", explode(sequence(first_chunk, owning_chunk)))
        .withColumn("earned", sum(discounted_rewards, lit(0.0)))
        .where(col("_stretch") == owning_chunk)
        .drop("_stretch")
    )


def compute_observed_returns(
    lines: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = DEFAULT_SETTINGS,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Compute ``n_moves``, the mean return (``value``) and its ``std_error`` per directed pair.

    Fitted values assume the best offer is taken at every later step; these reflect actual customer
    behaviour. The standard error assumes independent returns and is null for a single observation.
    """
    transitions = with_rewards(
        build_numbered_transitions(lines, order), rewards, settings.default_reward
    )
    pair_cols = (
        col("antecedent").alias("premise"),
        col("consequent").alias("conclusion"),
    )
    return (
        with_returns(transitions, settings)
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("n_moves"),
            avg("earned").alias("value"),
            (stddev_samp("earned") / sqrt(count("*"))).alias("std_error"),
        )
    )
