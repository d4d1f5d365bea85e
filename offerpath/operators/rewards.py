"""Item rewards: the amount earned per sale. A reward table has columns ``state`` and ``reward``."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import NumericType, StringType

from offerpath.checks import require_columns, require_unique
from offerpath.functions.numbers import finite_or_null, is_finite
from offerpath.operators.joins import lookup
from offerpath.operators.ordering import OrderedGroups

DEFAULT_REWARD = 1.0


class ValidatedRewards(NamedTuple):
    """Wraps a ``table`` from `get_valid_rewards` so that later lookups can skip validation."""

    table: DataFrame


Rewards = DataFrame | Mapping[str, float] | ValidatedRewards | None


def get_valid_rewards(
    spark: SparkSession, rewards: DataFrame | Mapping[str, float]
) -> DataFrame:
    """Return the finite rewards from a DataFrame or mapping. Raise on duplicate states."""
    if isinstance(rewards, DataFrame):
        require_columns(
            rewards.schema, {"state": StringType, "reward": NumericType}, "the rewards"
        )
        require_unique(rewards, "state", "the rewards")
    else:
        rows = [(state, float(reward)) for state, reward in rewards.items()]
        rewards = spark.createDataFrame(rows, "state string, reward double")
    reward = col("reward").cast("double")
    return rewards.where(is_finite(reward)).select("state", reward.alias("reward"))


def validate_rewards(spark: SparkSession, rewards: Rewards) -> ValidatedRewards | None:
    """Validate rewards once for reuse across lookups, as each table check triggers a Spark job."""
    if rewards is None or isinstance(rewards, ValidatedRewards):
        return rewards
    return ValidatedRewards(get_valid_rewards(spark, rewards))


def unusable_rewards(rewards: DataFrame) -> DataFrame:
    """Return rows whose reward is null or non-finite and therefore falls back to the default."""
    return rewards.where(finite_or_null(col("reward")).isNull())


def _fill_default_reward(df: DataFrame, reward: Column, default: float) -> DataFrame:
    filled = coalesce(reward, lit(float(default)))
    return df.withColumns({"reward": filled, "defaulted": reward.isNull()})


def with_rewards(
    df: DataFrame,
    rewards: Rewards,
    default: float = DEFAULT_REWARD,
    item: str = "consequent",
) -> DataFrame:
    """Add the ``reward`` for each row's item and a ``defaulted`` flag.

    The default only fills missing rewards. It is not a lower bound: smaller rewards are unchanged.
    """
    if rewards is None:
        return _fill_default_reward(df, lit(None).cast("double"), default)
    joined = lookup(
        df, validate_rewards(df.sparkSession, rewards).table, [(item, "state")]
    )
    return _fill_default_reward(joined, col("reward"), default)


def is_valid_change() -> Column:
    """Check that a change feed row has a state and a finite reward, or null to remove it."""
    reward = col("reward")
    return col("state").isNotNull() & (reward.isNull() | is_finite(reward))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per state by ``changed_at``, then by highest ``change_id``."""
    latest = F.max(struct("changed_at", "change_id", "reward"))
    return (
        changes.groupBy("state").agg(latest.alias("latest")).select("state", "latest.*")
    )


def with_rewards_as_of(
    events: DataFrame,
    rewards: DataFrame,
    changes: DataFrame,
    *,
    item: str,
    time: str,
    default: float = DEFAULT_REWARD,
) -> DataFrame:
    """Like `with_rewards`, but apply the change feed to the rewards as of each event's time.

    Changes and events are unioned into one timeline per item. This avoids a many-to-many join for
    hot items with many changes and many events.
    """
    change_rows = changes.where(is_valid_change()).select(
        col("state").alias(item),
        col("changed_at").alias(time),
        lit(False).alias("_is_event"),
        col("change_id").alias("_change_id"),
        struct("reward").alias("_change"),
    )
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        change_rows, allowMissingColumns=True
    )
    events_with_change = (
        OrderedGroups.of(timeline, [item], [time, "_is_event", "_change_id"])
        .with_previous("_in_force", "_change")
        .rows()
        .where("_is_event")
    )
    joined = lookup(
        events_with_change,
        get_valid_rewards(events.sparkSession, rewards),
        [(item, "state")],
    )
    has_change = col("_in_force").isNotNull()
    reward = when(has_change, col("_in_force.reward")).otherwise(col("reward"))
    return _fill_default_reward(joined, reward, default).select(
        *events.columns, "reward", "defaulted"
    )
