"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from offerpath.operators.joins import JoinKey, lookup
from offerpath.session import session_settings
from offerpath.workspace import materialise

# Join key for per-document results. It includes the text hash so that rows with null or
# duplicate ids still get their own results.
DOCUMENT_KEY = ("doc_id", "text_hash")

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: rows are whole documents, and the JVM and Python hold each batch at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its upstream shuffle files.

    A job then needs only enough local disk for its largest step, not for all steps combined.
    """
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialise(df, compression="zstd")


def shuffle_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[JoinKey], how: str = "left"
) -> DataFrame:
    """Run `lookup` as a sort-merge join, so a table that grows with the corpus is never broadcast.

    A trial run on a sample then uses the same plan as the full job and reflects its costs.
    """
    return lookup(df, lookup_df.hint("merge"), on, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fingerprint(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as ``print_high`` and ``print_low``, for grouping large values."""
    return [
        xxhash64(value).alias("print_high"),
        xxhash64(lit(1), value).alias("print_low"),
    ]


FINGERPRINT_COLUMNS = ("print_high", "print_low")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and ``text``."""
    return docs.select(*_document_key(), "text")


def _document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_columns(
    df: DataFrame, keys: list[Column], lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, joining ``keys`` to its columns of the same name.

    ``df`` may have arbitrary other columns. Any with the same name as an added column are replaced.
    """
    packed = df.select(struct("*").alias("_row"), *keys)
    joined = lookup(packed, lookup_df, packed.columns[1:], how)
    added_cols = joined.columns[len(packed.columns) :]
    replaced = {name.lower() for name in added_cols}
    original_cols = (
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced
    )
    return joined.select(*original_cols, *added_cols)


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``results`` (at most one row per `DOCUMENT_KEY`) using a sort-merge `join_columns`."""
    return join_columns(docs, _document_key(), results.hint("merge"), how)
