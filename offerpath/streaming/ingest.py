"""Ingest point-of-sale (POS) log files into a table as they arrive."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from offerpath.operators.joins import lookup
from offerpath.operators.transactions import LOG_COLUMNS, filter_purchases
from offerpath.sources.delimited import Dialect, text_schema
from offerpath.sources.listing import decode_path, copy_hidden_files, scanned_file_name
from offerpath.sources.logs import POS_HEADER, POS_SEPARATOR
from offerpath.sources.tables import Table
from offerpath.storage import Storage
from offerpath.streaming.job import StreamJob

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

_LINES_SCHEMA = "transactid string, itemid string, seq struct<file_name: string, split: bigint, row: bigint>"
_QUARANTINE_SCHEMA = "file_name string, header array<string>"


def _read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    # Without recursiveFileLookup, a subfolder such as "run=2" would be inferred as a partition and
    # hide its sibling files. The default maxFileAge ignores files a week older than the newest.
    lines = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).text(path)
    folder = re.sub(_SCHEME_AND_HOST, "", Storage(spark).qualified(path)).rstrip("/")
    file_name = decode_path(col("_metadata.file_name"))
    file_path = regexp_replace(
        decode_path(col("_metadata.file_path")), _SCHEME_AND_HOST, ""
    )
    record = Dialect(POS_SEPARATOR).parse(col("value"), text_schema(list(LOG_COLUMNS)))
    return (
        lines.where(file_path == concat(lit(f"{folder}/"), file_name))
        .select(
            scanned_file_name(), "_metadata.file_block_start", record.alias("record")
        )
        .select("file_name", col("file_block_start").alias("split"), "record.*")
    )


class LogIngest(StreamJob):
    """Appends the purchase lines of each file that starts with the POS header.

    ``seq`` orders rows by file name and then by line, so transitions can be counted from the table.
    Other files are left in place and recorded, with their header, in `quarantine`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = Table(spark, f"{folder}/lines", _LINES_SCHEMA)
        self.quarantine = Table(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self._watched: str | None = None
        self._revealed = f"{folder}/revealed"

    def watch(self, path: str) -> DataFrame:
        """Return the job's input stream: the first three fields of every line in a folder.

        Spark's file source skips files whose names start with "_" or ".". The job makes visible
        copies of them on every start and after each batch.
        """
        self._watched = path
        Storage(self.spark).make_folder(self._revealed)
        return _read_line_stream(self.spark, path).union(
            _read_line_stream(self.spark, self._revealed)
        )

    def _reveal_hidden_files(self) -> None:
        if self._watched:
            copy_hidden_files(
                self.spark, Storage(self.spark).entries(self._watched), self._revealed
            )

    def prepare(self, lines: DataFrame) -> DataFrame:
        self._reveal_hidden_files()
        return lines

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        lines = self.settle(batch_df.withColumn("row", monotonically_increasing_id()))
        headers = (
            lines.where(col("split") == 0)
            .groupBy("file_name")
            .agg(min_by(array(*LOG_COLUMNS), "row").alias("header"))
        )
        self.quarantine.append(
            headers.where(col("header") != lit(list(POS_HEADER))), load_id
        )
        valid_lines = lookup(
            lines, self.quarantine.read_loads(load_id), ["file_name"], "left_anti"
        )
        seq = struct("file_name", "split", "row").alias("seq")
        self._lines.append(
            filter_purchases(valid_lines).select("transactid", "itemid", seq), load_id
        )
        self._reveal_hidden_files()

    def read(self) -> DataFrame:
        return self._lines.read().select("seq.file_name", "*")
