"""Online learning: tap feedback updates the action values used to build later slates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from offerpath.operators.exploration import (
    DEFAULT_EXPLORATION,
    Exploration,
    Pool,
    build_pool,
)
from offerpath.operators.feedback import count_taps
from offerpath.operators.joins import lookup
from offerpath.operators.policy import finite_actions, model_states
from offerpath.operators.rewards import Rewards, with_rewards
from offerpath.operators.transitions import PAIR
from offerpath.operators.values import DEFAULT_SETTINGS
from offerpath.plans.serving import recommend
from offerpath.sources.tables import KeyedTable, Table
from offerpath.streaming.job import StreamJob, deduplicate_stream
from offerpath.streaming.serving import SLATE_SCHEMA
from offerpath.workspace import materialise

_ACTION_KEY = ("premise", "conclusion")
_VALUES_SCHEMA = (
    "premise string, conclusion string, value double, n_shown bigint, n_taps bigint"
)


class OnlineLearner(StreamJob):
    """Serves each batch's requests from the current action values, then updates them from its taps.

    The update is Q-learning. Each offer with feedback is one observation of its action's value:
    the item's reward if it was tapped, plus the discounted maximum value of the next state. A value
    is the running mean of its observations and a prior weighted as ``prior_offers`` observations.
    The prior is the initial model's value, or 0 for a pair seen only through exploration.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrame,
        rewards: Rewards = None,
        *,
        exploration: Exploration = DEFAULT_EXPLORATION,
        pool: Pool | None = None,
        discount: float = DEFAULT_SETTINGS.discount,
        prior_offers: int = 10,
    ):
        super().__init__(spark, folder)
        self._rewards = rewards
        self._exploration = exploration
        self._pool = (pool or build_pool(model_states(model))).stored()
        self._discount = discount
        self._prior_offers = prior_offers
        self.slates = Table(spark, f"{folder}/slates", f"{SLATE_SCHEMA}, state string")
        self._values = KeyedTable(
            spark, f"{folder}/values", _VALUES_SCHEMA, _ACTION_KEY
        )
        zero = lit(0).cast("long")
        initial_values = (
            finite_actions(model)
            .groupBy(*_ACTION_KEY)
            .agg(F.max("value").alias("value"))
        )
        self._values.upsert(
            initial_values.withColumns({"n_shown": zero, "n_taps": zero}), "start"
        )

    def prepare(self, requests: DataFrame, served: DataFrame) -> DataFrame:
        request_events = requests.select("request_id", "state", "amount")
        feedback_events = served.select("request_id", "slot", "state", "item", "tapped")
        return deduplicate_stream(
            request_events.unionByName(feedback_events, allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        events = self.settle(batch_df)
        batch_states = events.select(
            explode(array("state", "item")).alias("premise")
        ).distinct()
        current_values = materialise(self._values.read(only=batch_states))
        requests = events.where(col("slot").isNull())
        slates = recommend(requests, current_values, self._exploration, self._pool)
        self.slates.append(
            slates.join(requests.select("request_id", "state"), "request_id"), load_id
        )
        self._values.upsert(self._updated(current_values, count_taps(events)), load_id)

    def read(self) -> DataFrame:
        """Return each action's ``value``, feedback counts and total slots served (``n_served``)."""
        served_counts = (
            self.slates.read()
            .groupBy("state", "item")
            .count()
            .toDF(*_ACTION_KEY, "n_served")
        )
        return (
            self._values.read().join(served_counts, list(_ACTION_KEY), "full").fillna(0)
        )

    def _updated(self, current_values: DataFrame, tap_counts: DataFrame) -> DataFrame:
        max_values = (
            current_values.groupBy("premise").max("value").toDF("consequent", "best")
        )
        item_rewards = with_rewards(
            tap_counts.select("consequent").distinct(), self._rewards
        )
        next_state_values = item_rewards.join(max_values, "consequent", "left").fillna(
            0, "best"
        )
        mean_reward = col("reward") * col("n_taps") / col("n_shown")
        td_targets = (
            lookup(tap_counts, next_state_values, ["consequent"])
            .select(
                *PAIR, "n_shown", "n_taps", mean_reward + self._discount * col("best")
            )
            .toDF(*_ACTION_KEY, "new_shown", "new_taps", "observed")
        )
        merged = lookup(td_targets, current_values, _ACTION_KEY).fillna(
            0, ["value", "n_shown", "n_taps"]
        )
        n_shown = col("n_shown") + col("new_shown")
        step_size = col("new_shown") / (n_shown + self._prior_offers)
        return merged.select(
            *_ACTION_KEY,
            (col("value") + step_size * (col("observed") - col("value"))).alias(
                "value"
            ),
            n_shown.alias("n_shown"),
            (col("n_taps") + col("new_taps")).alias("n_taps"),
        )
