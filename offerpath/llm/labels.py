"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64


def is_held_out() -> Column:
    """Return whether a row is in the evaluation holdout, which covers a third of the ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls are ignored and conflicts resolve to 1."""
    binary_labels = labels.select(
        "doc_id", (col(column).cast("int") > 0).cast("int").alias("label")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def drawn(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash, independent of partitioning and order."""
    return df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_rows)
