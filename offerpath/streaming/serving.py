"""Serve and monitor streams of requests and log lines with a fixed model.

Requests are deduplicated however late a retry arrives, so they stay in streaming state without a
watermark. `StreamJob` stores that state off-heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, struct

from offerpath.functions.clock import hour_start
from offerpath.operators.exploration import (
    DEFAULT_EXPLORATION,
    Exploration,
    Pool,
    build_pool,
    explore,
)
from offerpath.operators.joins import lookup
from offerpath.operators.policy import (
    finite_actions,
    greedy_actions,
    model_states,
    ranked_actions,
)
from offerpath.operators.slates import REQUEST_COLUMNS, build_greedy_slates
from offerpath.operators.transactions import filter_purchases
from offerpath.sources.tables import KeyedTable, Table
from offerpath.streaming.job import StreamJob, deduplicate_stream
from offerpath.workspace import materialise

SLATE_SCHEMA = (
    "request_id bigint, rank int, greedy_item string, item string, explored boolean"
)


def _deduplicate_valid_requests(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the requests for at least one offer and deduplicate retries."""
    return deduplicate_stream(
        requests.where(col("amount") >= 1).select(*REQUEST_COLUMNS, *extra_columns)
    )


class SlateServer(StreamJob):
    """Appends an epsilon-greedy slate for each request, identical to the batch serving result."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrame,
        exploration: Exploration = DEFAULT_EXPLORATION,
        pool: Pool | None = None,
    ):
        super().__init__(spark, folder)
        self._pool = (pool or build_pool(model_states(model))).stored()
        self._ranked = materialise(ranked_actions(model))
        self._exploration = exploration
        self._slates = Table(spark, f"{folder}/slates", SLATE_SCHEMA)

    def prepare(self, requests: DataFrame) -> DataFrame:
        return _deduplicate_valid_requests(requests)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        greedy_slates = build_greedy_slates(self.settle(batch_df), self._ranked)
        self._slates.append(
            explore(greedy_slates, self._pool, self._exploration), load_id
        )

    def read(self) -> DataFrame:
        return self._slates.read()


class CurrentOffers(StreamJob):
    """Upserts each transaction's latest item (``state``) and the best next ``offer``."""

    def __init__(self, spark: SparkSession, folder: str, model: DataFrame):
        super().__init__(spark, folder)
        best_offers = (
            greedy_actions(model).select("premise", "conclusion").toDF("state", "offer")
        )
        self._best = materialise(best_offers)
        schema = "transactid string, state string, seq bigint, offer string"
        self._offers = KeyedTable(spark, f"{folder}/offers", schema, ["transactid"])

    def prepare(self, log: DataFrame) -> DataFrame:
        last_line = F.max(struct("seq", col("itemid").alias("state")))
        latest_purchases = (
            filter_purchases(log).groupBy("transactid").agg(last_line.alias("last"))
        )
        return latest_purchases.select("transactid", "last.state", "last.seq")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._offers.upsert(
            lookup(self.settle(batch_df), self._best, ["state"]), load_id
        )

    def read(self) -> DataFrame:
        return self._offers.read()


class MissMonitor(StreamJob):
    """Tracks hourly counts of requests that the model cannot fill, or can only partially fill."""

    def __init__(self, spark: SparkSession, folder: str, model: DataFrame):
        super().__init__(spark, folder)
        action_counts = (
            finite_actions(model).groupBy("premise").count().toDF("state", "supply")
        )
        self._supply = materialise(action_counts)
        schema = (
            "hour_start timestamp_ntz, n_requests bigint, n_unanswered bigint, n_short bigint, "
            "n_missing_slots bigint"
        )
        self._hours = KeyedTable(spark, f"{folder}/hours", schema, ["hour_start"])

    def prepare(self, requests: DataFrame) -> DataFrame:
        return _deduplicate_valid_requests(
            requests.where(col("asked_at").isNotNull()), "asked_at"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        missing_slots = col("amount") - coalesce("supply", lit(0))
        hourly_counts = (
            lookup(self.settle(batch_df), self._supply, ["state"])
            .groupBy(hour_start(col("asked_at")).alias("hour_start"))
            .agg(
                count("*").alias("n_requests"),
                count_if(col("supply").isNull()).alias("n_unanswered"),
                count_if(col("supply") < col("amount")).alias("n_short"),
                F.sum(greatest(missing_slots, lit(0))).alias("n_missing_slots"),
            )
        )
        self._hours.add(hourly_counts, load_id)

    def read(self) -> DataFrame:
        return self._hours.read()
