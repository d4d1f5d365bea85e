"""Approximate statistics over the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators import sketches
from offerpath.operators.transitions import build_transitions
from offerpath.queries.inputs import load_purchases
from offerpath.sources.tables import Table
from offerpath.workspace import new_job_folder


def approx_item_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct transaction count per item using only stored weekly sketches."""
    sketch_table = Table(spark, new_job_folder(spark, "reach-summaries"))
    sketch_table.replace(
        sketches.build_weekly_reach_sketches(load_purchases(spark, sf_dir))
    )
    return sketches.estimate_reach(sketch_table.read())


def approx_heavy_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (pairs with at least 0.05% of all transitions) in bounded memory."""
    return sketches.find_frequent_pairs(
        build_transitions(load_purchases(spark, sf_dir))
    )


def approx_transaction_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate transaction length percentiles per channel, to help choose the training depth."""
    return sketches.estimate_length_percentiles(load_purchases(spark, sf_dir))
