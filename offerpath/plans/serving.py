"""Serving jobs that build slates from a model and a table of requests."""

from pyspark.sql import DataFrame

from offerpath.operators.exploration import (
    DEFAULT_EXPLORATION,
    Exploration,
    Pool,
    build_pool,
    explore,
)
from offerpath.operators.policy import model_states, ranked_actions
from offerpath.operators.slates import build_greedy_slates
from offerpath.plans.releases import validate_model_files
from offerpath.sources.models import get_valid_records, import_model
from offerpath.sources.tables import Table
from offerpath.workspace import scratch_scope


def recommend(
    requests: DataFrame,
    model: DataFrame,
    exploration: Exploration = DEFAULT_EXPLORATION,
    pool: Pool | None = None,
) -> DataFrame:
    """Build epsilon-greedy slates that explore ``pool``, which defaults to the model's states."""
    slates = build_greedy_slates(requests, ranked_actions(model))
    return explore(slates, pool or build_pool(model_states(model)), exploration)


def serve_from_files(
    requests: DataFrame,
    model_path: str,
    output_folder: str,
    exploration: Exploration = DEFAULT_EXPLORATION,
) -> Table:
    """Serve requests from a model's CSV files, overwriting the previous run's output.

    Writes two tables to the output folder: ``slates``, and ``quarantine`` for invalid model records.
    """
    spark = requests.sparkSession
    slates = Table(spark, f"{output_folder}/slates")
    with scratch_scope(spark):
        records = validate_model_files(spark, model_path, f"{output_folder}/quarantine")
        slates.replace(recommend(requests, get_valid_records(records), exploration))
    return slates


def serve_greedily(requests: DataFrame, model_path: str, slates_path: str) -> Table:
    """Serve requests from an exported model without exploration, including each offer's value."""
    spark = requests.sparkSession
    slates = Table(spark, slates_path)
    with scratch_scope(spark):
        slates.replace(
            build_greedy_slates(
                requests, ranked_actions(import_model(spark, model_path))
            )
        )
    return slates
