"""Training jobs that fit a model from logs, stored counts or feedback."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit
from pyspark.sql.types import NumericType

from offerpath.checks import require_columns
from offerpath.operators import transitions
from offerpath.operators.feedback import smoothed_tap_rates
from offerpath.operators.periods import count_rolling_moves
from offerpath.operators.policy import greedy_actions, top_actions
from offerpath.operators.rewards import Rewards, unusable_rewards
from offerpath.operators.transactions import LOG_COLUMNS, is_purchase, filter_purchases
from offerpath.operators.values import DEFAULT_SETTINGS, FitSettings, action_values
from offerpath.plans.reports import set_aside
from offerpath.sources.delimited import text_schema
from offerpath.sources.logs import POS_SEPARATOR, LogFolder
from offerpath.sources.models import export_model
from offerpath.sources.tables import PartitionedTable, Table
from offerpath.workspace import scratch_scope

logger = logging.getLogger(__name__)

# Defaults for the regular training jobs: look ahead four transitions.
JOB_SETTINGS = FitSettings(depth=4)

# Up to this many periods, a join can cheaply compare a transition with every period of its item.
_FEW_PERIODS_THRESHOLD = 128


def fit_log(
    log: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = JOB_SETTINGS,
    *,
    by: Sequence[str] = (),
    mark_ending: bool = False,
) -> DataFrame:
    """Fit action values from a raw log, with one independent model per group if ``by`` is set."""
    counts = transitions.count_transitions(
        filter_purchases(log), by=by, mark_ending=mark_ending
    )
    return action_values(
        transitions.with_probabilities(counts, by=by), rewards, settings, by=by
    )


def train_from_folder(
    spark: SparkSession,
    import_folder: str,
    model_path: str,
    settings: FitSettings = JOB_SETTINGS,
) -> dict[str, list[str]]:
    """Fit a model on a folder of POS logs and export it as CSV, overwriting the previous export.

    The first three fields of every file are read as transaction, item and type, ordered by file
    name and line number. Logs and returns any headers that differ from the first file's.
    """
    schema = text_schema(list(LOG_COLUMNS))
    folder = LogFolder(spark, import_folder, separator=POS_SEPARATOR, schema=schema)
    with scratch_scope(spark):
        purchases = folder.read_in_order(keep=is_purchase())
        mismatched_headers = folder.differing_headers()
        for name, header in mismatched_headers.items():
            logger.warning(
                "%s is read by position although its header differs: %s", name, header
            )
        export_model(fit_log(purchases, settings=settings), model_path)
    return mismatched_headers


def train_rewarded(
    log: DataFrame,
    rewards: DataFrame,
    model_path: str,
    report_path: str,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit with rewards and end markers, export the model and report invalid rewards."""
    with scratch_scope(log.sparkSession):
        model = fit_log(log, rewards, settings, mark_ending=True)
        set_aside(
            unusable_rewards(rewards), report_path, "rewards are null or not finite"
        )
        export_model(model, model_path)


def publish_best_offers(
    log: DataFrame, path: str, k: int = 3, settings: FitSettings = JOB_SETTINGS
) -> Table:
    """Overwrite the table at ``path`` with the top ``k`` next offers for each item."""
    require_columns(log.schema, LOG_COLUMNS | {"seq": NumericType}, "the log")
    offers = Table(log.sparkSession, path)
    with scratch_scope(log.sparkSession):
        offers.replace(top_actions(fit_log(log, settings=settings), k))
    return offers


def publish_channel_models(
    log: DataFrame,
    path: str,
    settings: FitSettings = JOB_SETTINGS,
    *,
    keep_others: bool = False,
) -> PartitionedTable:
    """Fit one model per ``channel`` in a single run and write each to its own partition.

    With ``keep_others``, partitions of channels with no transitions in ``log`` are preserved.
    """
    models = PartitionedTable(log.sparkSession, path, "channel")
    write_models = models.replace_partitions if keep_others else models.replace
    with scratch_scope(log.sparkSession):
        write_models(fit_log(log, settings=settings, by=["channel"]))
    return models


def backfill_best_offers(
    log: DataFrame, window_weeks: int = 4, settings: FitSettings = JOB_SETTINGS
) -> DataFrame:
    """Return each state's best offer for every period, retraining weekly on a rolling window."""
    period_cols = ["period_start"]
    counts = count_rolling_moves(filter_purchases(log), window_weeks)
    has_few_periods = (
        counts.select(*period_cols).distinct().count() <= _FEW_PERIODS_THRESHOLD
    )
    probabilities = transitions.with_probabilities(
        counts, by=period_cols, few_groups=has_few_periods
    )
    model = action_values(
        probabilities, settings=settings, by=period_cols, few_groups=has_few_periods
    )
    return greedy_actions(model, period_cols)


def fit_with_history(
    log: DataFrame,
    monthly_counts: DataFrame,
    current_month: date,
    lookback_months: int = 12,
    settings: FitSettings = JOB_SETTINGS,
) -> DataFrame:
    """Fit on the log plus ``lookback_months`` of prior counts, decayed with a one-month half-life."""
    month = col("month_start")
    cutoff = lit(current_month.replace(day=1))
    recent_counts = monthly_counts.where(
        (month >= add_months(cutoff, -lookback_months)) & (month < cutoff)
    )
    weights = transitions.blend_with_history(
        transitions.count_transitions(filter_purchases(log)),
        transitions.drop_end_transitions(recent_counts),
        current_month,
    )
    probabilities = transitions.with_probabilities(weights, weight="weight")
    return action_values(probabilities, settings=settings, keep=["weight"])


def fit_feedback(
    served_offers: DataFrame,
    rewards: Rewards = None,
    settings: FitSettings = JOB_SETTINGS,
) -> DataFrame:
    """Fit action values using each pair's smoothed tap rate as its transition probability."""
    rates = smoothed_tap_rates(served_offers).withColumn("probability", col("tap_rate"))
    return action_values(rates, rewards, settings, keep=["n_shown", "tap_rate"])
