"""Replay stored tables and archived files through a streaming job, for backfills or testing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, lpad, when

from offerpath.operators.ordering import OrderedGroups
from offerpath.sources.archive import restore_files
from offerpath.storage import Storage
from offerpath.streaming.job import StreamJob

NUM_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A stream over a watched folder, and a callback that moves the n-th batch into that folder."""

    stream: DataFrame
    deliver: Callable[[int], None]


def arrival_order() -> Column:
    """Return a sort key of file path and row index, for Parquet tables stored in arrival order."""
    row_index = lpad(col("_metadata.row_index").cast("string"), 19, "0")
    return concat_ws(" ", "_metadata.file_path", row_index)


def compute_batch_boundaries(
    sort_keys: DataFrame, num_batches: int = NUM_BATCHES
) -> list:
    """Split a single column's distinct values into equal-sized batches; return their lower bounds.

    No batch is empty unless there are too few values, and outliers do not skew the boundaries.
    """
    distinct_keys = (
        sort_keys.toDF("place").dropna().distinct().withColumn("feed", lit(0))
    )
    ranked = (
        OrderedGroups.of(distinct_keys, ["feed"], ["place"])
        .with_position("number")
        .rows()
    )
    num_keys = distinct_keys.count()
    start_ranks = [
        batch_index * num_keys // num_batches + 1 for batch_index in range(num_batches)
    ]
    return sorted(
        row.place for row in ranked.where(col("number").isin(start_ranks)).collect()
    )


def with_batch_index(
    df: DataFrame,
    sort_key: Column,
    num_batches: int = NUM_BATCHES,
    starts: list | None = None,
) -> DataFrame:
    """Add a zero-based batch index, ``delivery``, based on ``sort_key``. Null keys go to batch 0.

    To keep feeds aligned, pass them the same ``starts`` from `compute_batch_boundaries`.
    """
    starts = (
        compute_batch_boundaries(df.select(sort_key), num_batches)
        if starts is None
        else starts
    )
    boundary_flags = (when(sort_key >= start, 1).otherwise(0) for start in starts[1:])
    return df.withColumn("delivery", sum(boundary_flags, lit(0)))


def build_table_feed(
    df: DataFrame, sort_key: Column, folder: str, starts: list | None = None
) -> Feed:
    """Stage a table in ``folder`` as batches ordered by ``sort_key``."""
    spark = df.sparkSession
    storage = Storage(spark)
    staging_dir = f"{folder}/staged"
    input_dir = f"{folder}/inbox"
    with_batch_index(df, sort_key, starts=starts).write.partitionBy("delivery").parquet(
        staging_dir
    )
    storage.make_folder(input_dir)

    def deliver_batch(batch_index: int) -> None:
        if storage.exists(f"{staging_dir}/delivery={batch_index}"):
            storage.move(
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/delivery-{batch_index}",
            )

    reader = spark.readStream.schema(df.schema)
    return Feed(reader.parquet(input_dir, recursiveFileLookup=True), deliver_batch)


def build_log_file_feed(
    archived_lines: DataFrame,
    watched_subdir: str,
    folder: str,
    read_stream: Callable[[str], DataFrame],
) -> Feed:
    """Stage archived log files in ``folder`` and stream ``watched_subdir`` with ``read_stream``."""
    spark = archived_lines.sparkSession
    storage = Storage(spark)
    staging_dir = f"{folder}/staged"
    input_dir = f"{folder}/inbox"
    sorted_paths = sorted(
        restore_files(archived_lines, staging_dir),
        key=lambda path: path.rsplit("/")[-1],
    )
    storage.make_folder(f"{input_dir}/{watched_subdir}")

    def deliver_batch(batch_index: int) -> None:
        batch_paths = (
            path
            for i, path in enumerate(sorted_paths)
            if i * NUM_BATCHES // len(sorted_paths) == batch_index
        )
        storage.move_all(
            {f"{staging_dir}/{path}": f"{input_dir}/{path}" for path in batch_paths}
        )

    return Feed(read_stream(f"{input_dir}/{watched_subdir}"), deliver_batch)


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Replay the batches in order, restarting the job for each one, and return its result."""
    for batch_index in range(NUM_BATCHES):
        for feed in feeds:
            feed.deliver(batch_index)
        job.start(*(feed.stream for feed in feeds)).awaitTermination()
    return job.read()
