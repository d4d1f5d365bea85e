"""Input loaders shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators.transactions import filter_purchases
from offerpath.operators.transitions import sum_counts, with_probabilities
from offerpath.sources.archive import restore_files
from offerpath.sources.catalog import load_table

# Train/test split: evaluations train on data before this date and test on the rest.
TEST_START_DATE = date(2025, 3, 10)


def load_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the purchase lines from ``translog``."""
    return filter_purchases(load_table(spark, sf_dir, "translog"))


def load_stored_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute transition probabilities from ``past_counts``, aggregated over all months."""
    return with_probabilities(sum_counts(load_table(spark, sf_dir, "past_counts")))


def restore_log_files(spark: SparkSession, sf_dir: str, folder: str) -> str:
    """Write ``log_lines`` out as files and return the parent of the log folders."""
    restore_files(load_table(spark, sf_dir, "log_lines"), f"{folder}/logs")
    return f"{folder}/logs"


def restore_release_files(spark: SparkSession, sf_dir: str, folder: str) -> str:
    """Write ``model_lines`` out as files and return the release folder."""
    restore_files(load_table(spark, sf_dir, "model_lines"), f"{folder}/release")
    return f"{folder}/release"
