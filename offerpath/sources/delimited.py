"""Read sets of delimited text files whose headers may differ."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from offerpath.sources.listing import (
    decode_path,
    ensure_readable_paths,
    scanned_file_name,
)
from offerpath.storage import Entry, literal_path
from offerpath.workspace import materialise, create_empty_df


@dataclass(frozen=True)
class Dialect:
    """CSV format options. ``escape`` is the character that escapes a quote in a quoted field.

    With ``multi_line``, quoted fields may contain line breaks, but each file is read by one task.
    """

    separator: str = ","
    escape: str = "\\"
    multi_line: bool = False

    def options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "escape": self.escape,
            "multiLine": str(self.multi_line),
        }

    def parse(self, line: Column, schema: StructType, **options: str) -> Column:
        """Parse a line into a struct by position. Missing fields are null; extras are ignored."""
        return from_csv(line, schema.toDDL(), self.options() | options)

    def split(self, header: str) -> list[str]:
        escape = None if self.escape == '"' else self.escape
        return next(csv.reader([header], delimiter=self.separator, escapechar=escape))


def text_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema so that IDs such as "007" are preserved."""
    return StructType([StructField(name, StringType()) for name in names])


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains anything other than spaces."""
    return trim(line) != ""


def line_order() -> Column:
    """Return a sort key by file name and line, stable only while the input splits are unchanged."""
    split_offset = col("_metadata.file_block_start").alias("split")
    return struct(
        scanned_file_name(), split_offset, monotonically_increasing_id().alias("row")
    )


def row_index_in_partition() -> Column:
    """Return the 0-based index within a partition: the low bits of Spark's monotonic ID."""
    return monotonically_increasing_id() % 2**33


def _clone_session_with_task_per_split(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it so scans never pack multiple files into one task."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    split_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


class DelimitedFiles:
    """Reader for files that share a dialect. Line 1 of each file is its header, even if blank.

    Later lines that are empty or only spaces are skipped, and empty fields are null. Reading the
    records also caches the headers, so only one scan is needed if the records are read first.
    """

    def __init__(self, spark: SparkSession, files: list[Entry], dialect: Dialect):
        self._spark = spark
        self._paths = ensure_readable_paths(spark, files)
        self._dialect = dialect
        self._first_lines: list[Row] | None = None

    def _lines(self, content: Column) -> DataFrame:
        """Evaluate ``content`` on each line's ``value`` and add the sort key ``seq``."""
        reader = _clone_session_with_task_per_split(self._spark).read
        # Splitting on LF only preserves a header's CR, which identifies the file's line ending.
        text_df = reader.text(
            self._paths, lineSep="\n" if self._dialect.multi_line else None
        )
        is_header = (col("_metadata.file_block_start") == 0) & (
            row_index_in_partition() == 0
        )
        return (
            text_df.withColumn(
                "header", when(is_header, struct("_metadata.file_path", "value"))
            )
            .where(col("header").isNotNull() | is_non_blank(col("value")))
            .select(line_order().alias("seq"), "header", content.alias("content"))
        )

    def _collect_first_lines(self, lines_df: DataFrame) -> None:
        headers_df = lines_df.where(col("header").isNotNull()).select(
            "seq.file_name",
            decode_path(col("header.file_path")).alias("path"),
            "header.value",
        )
        self._first_lines = sorted(headers_df.collect())

    def _store_records(self, lines_df: DataFrame) -> DataFrame:
        materialised_df = materialise(lines_df, self._spark)
        self._collect_first_lines(materialised_df)
        return materialised_df.where(col("header").isNull())

    @property
    def headers(self) -> dict[str, list[str]]:
        """The column names of each non-empty file, ordered by file name.

        Headers are extracted on the executors; only one row per file is collected to the driver.
        """
        if self._first_lines is None:
            self._collect_first_lines(self._lines(lit(None)))
        return {
            row.file_name: self._dialect.split(row.value) for row in self._first_lines
        }

    def unlike_first(self) -> dict[str, list[str]]:
        """Return the headers that differ from the first file's, keyed by file name."""
        first_header = next(iter(self.headers.values()), None)
        return {
            name: header
            for name, header in self.headers.items()
            if header != first_header
        }

    def missing(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Return the ``columns`` missing from each file's header, omitting complete files."""
        missing_by_file = {
            name: [c for c in columns if c not in header]
            for name, header in self.headers.items()
        }
        return {
            name: missing_cols
            for name, missing_cols in missing_by_file.items()
            if missing_cols
        }

    def read_by_position(self, record: Column, predicate: Column) -> DataFrame:
        """Materialise rows matching ``predicate``; return ``record``'s fields and ``seq``."""
        lines_df = self._lines(record).select(struct("*").alias("_line"), "content.*")
        filtered_df = lines_df.where(
            col("_line.header").isNotNull() | predicate
        ).select("_line.*")
        return self._store_records(filtered_df).select("content.*", "seq")

    def read_by_name(self, columns: Sequence[str]) -> DataFrame:
        """Return ``file_name`` and ``columns``, resolving positions from each file's header.

        Names must match exactly, and the first match is used. Files missing a column are skipped.
        Files with the same column positions are parsed together.
        """
        multi_line = self._dialect.multi_line
        lines_df = (
            None if multi_line else self._store_records(self._lines(col("value")))
        )
        files_by_layout = defaultdict(list)
        for header, first_line in zip(self.headers.values(), self._first_lines):
            if set(columns) <= set(header):
                line_sep = "\r\n" if first_line.value.endswith("\r") else "\n"
                files_by_layout[tuple(map(header.index, columns)), line_sep].append(
                    first_line
                )

        dfs = [create_empty_df(self._spark, text_schema(["file_name", *columns]))]
        for (column_indices, line_sep), files in files_by_layout.items():
            schema = text_schema([f"field_{i}" for i in range(max(column_indices) + 1)])
            if multi_line:
                reader = self._spark.read.options(
                    lineSep=line_sep, **self._dialect.options()
                )
                records_df = reader.csv(
                    [literal_path(f.path) for f in files], schema, header=True
                )
                records_df = records_df.select(scanned_file_name(), "*")
            else:
                layout_df = lines_df.where(
                    col("seq.file_name").isin([f.file_name for f in files])
                )
                parsed_df = layout_df.withColumn(
                    "content", self._dialect.parse(col("content"), schema)
                )
                records_df = parsed_df.select("seq.file_name", "content.*")
            dfs.append(
                records_df.select(
                    "file_name", *(schema.names[i] for i in column_indices)
                )
            )
        return reduce(DataFrame.union, dfs)
