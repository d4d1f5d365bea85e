"""Update the transition counts and the model from streaming input."""

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators.rewards import Rewards
from offerpath.operators.transactions import filter_purchases
from offerpath.operators.transitions import (
    COUNT_COLUMNS,
    PAIR,
    sum_counts,
    with_probabilities,
)
from offerpath.operators.values import FitSettings, action_values
from offerpath.plans.count_store import CountStore
from offerpath.plans.training import JOB_SETTINGS
from offerpath.sources.tables import KeyedTable, Table
from offerpath.streaming.job import StreamJob


class RunningCounts(StreamJob):
    """Maintains transition counts over log lines that may be late, duplicated or out of order.

    Late lines are never dropped, so every transaction's history is needed. It is stored in a table
    because, in per-key streaming state, a transaction that never closes would be one unbounded value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = CountStore(spark, folder)

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_purchases(log).select("transactid", "itemid", "transtype", "seq")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._store.apply(batch_df, load_id)

    def read(self) -> DataFrame:
        return self._store.read()


class ModelRefresh(StreamJob):
    """Adds each batch of counts to the stored totals, then refits and publishes the full model."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rewards: Rewards = None,
        settings: FitSettings = JOB_SETTINGS,
    ):
        super().__init__(spark, folder)
        self._rewards = rewards
        self._settings = settings
        totals_schema = "antecedent string, consequent string, frequency bigint"
        self._totals = KeyedTable(spark, f"{folder}/totals", totals_schema, PAIR)
        self._model = Table(
            spark, f"{folder}/model", "premise string, conclusion string, value double"
        )

    def prepare(self, counts: DataFrame) -> DataFrame:
        return counts.select(*COUNT_COLUMNS)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._totals.add(self.settle(sum_counts(batch_df)), load_id)
        probabilities = with_probabilities(self._totals.read())
        self._model.replace(
            action_values(probabilities, self._rewards, self._settings), load_id
        )

    def read(self) -> DataFrame:
        return self._model.read()
