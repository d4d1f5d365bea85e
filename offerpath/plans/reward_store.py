"""The reward table used for training, maintained from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerpath.operators.rewards import (
    is_valid_change,
    get_latest_changes,
    get_valid_rewards,
)
from offerpath.sources.tables import KeyedTable, Table

_SCHEMA = "state string, changed_at timestamp_ntz, change_id bigint, reward double"


class RewardStore:
    """Stores the latest change for each state, so changes can arrive out of order.

    A delete is kept as a tombstone (null reward) so that an older change cannot restore the state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rewards = KeyedTable(spark, f"{folder}/rewards", _SCHEMA, ["state"])
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def read(self) -> DataFrame:
        """Return each active ``state``, its ``reward`` and the ``change_id`` that set it, if any."""
        active_rewards = self._rewards.read().where(col("reward").isNotNull())
        return active_rewards.select("state", "reward", "change_id")

    def start_with(self, rewards: DataFrame) -> None:
        """Seed the table with the finite initial rewards. Any change takes precedence over them."""
        self._merge(
            get_valid_rewards(rewards.sparkSession, rewards), "starting-rewards"
        )

    def apply(self, changes: DataFrame, load_id: str) -> None:
        """Upsert valid changes and quarantine invalid ones. Idempotent per ``load_id``."""
        self.quarantine.append(changes.where(~is_valid_change()), load_id)
        self._merge(get_latest_changes(changes.where(is_valid_change())), load_id)

    def _merge(self, updates: DataFrame, load_id: str) -> None:
        candidates = self._rewards.read(only=updates).unionByName(
            updates, allowMissingColumns=True
        )
        self._rewards.upsert(get_latest_changes(candidates), load_id)
