"""Read folders of transaction log files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from offerpath.checks import InputError
from offerpath.operators.joins import lookup
from offerpath.sources.delimited import (
    DelimitedFiles,
    Dialect,
    is_non_blank,
    line_order,
    text_schema,
)
from offerpath.sources.listing import (
    list_data_files,
    ensure_readable_paths,
    scanned_file_name,
)
from offerpath.storage import Entry
from offerpath.workspace import materialise

logger = logging.getLogger(__name__)

# Point-of-sale (POS) log format: the separator and the first three column names.
POS_SEPARATOR = "|"
POS_HEADER = ("transactID", "itemID", "transType")


@dataclass(frozen=True)
class LogFolder:
    """Reader for the log files directly in ``path``; subfolders are skipped.

    ``file_format`` is any file format that Spark supports, and ``extension`` filters files by
    suffix. CSV columns are read by position, using ``schema`` if given and otherwise as strings
    named after the first file's header. A field that doesn't match its declared type becomes null.
    With ``strict``, reading fails if the headers differ.
    """

    spark: SparkSession
    path: str
    file_format: str = "csv"
    extension: str | None = None
    separator: str = ","
    header: bool = True
    schema: StructType | str | None = None
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    strict: bool = False

    @cached_property
    def files(self) -> list[Entry]:
        return list_data_files(self.spark, self.path, self.extension)

    @cached_property
    def _delimited(self) -> DelimitedFiles:
        return DelimitedFiles(self.spark, self.files, Dialect(self.separator))

    def differing_headers(self) -> dict[str, list[str]]:
        """Return headers differing from the first, by file name. Positional reads misalign them."""
        return self._delimited.unlike_first() if self._has_headers else {}

    def missing_columns(
        self, columns: Sequence[str] = POS_HEADER
    ) -> dict[str, list[str]]:
        """Return the missing columns for each file that `read_by_name` skips."""
        return self._delimited.missing(columns)

    def read(self) -> DataFrame:
        """Read all files in one scan, adding ``file_name`` to each record."""
        if self._has_headers:
            return self.read_in_order().drop("seq")
        return self._scan().select(scanned_file_name(), "*")

    def read_in_order(self, keep: Column | None = None) -> DataFrame:
        """Like `read`, but add a ``seq`` sort key that orders records by file name and line.

        Large files are still read in parallel splits. The records, optionally filtered by ``keep``,
        are materialised because Spark may split the files differently on the next scan.
        """
        keep = lit(True) if keep is None else keep
        if self._has_headers:
            materialised_df = self._delimited.read_by_position(self._csv_record(), keep)
        else:
            materialised_df = materialise(
                self._scan().withColumn("seq", line_order()).where(keep)
            )
        if self.strict and (mismatched_headers := self.differing_headers()):
            raise InputError(
                f"Headers differ from the first file's in {', '.join(mismatched_headers)}"
            )
        return materialised_df.select("seq.file_name", "*")

    def read_numbered(self) -> DataFrame:
        """Like `read`, but add ``record_no``, each record's 1-based position in its file."""
        records_df = self.read_in_order()
        data_cols = [
            name for name in records_df.columns if name not in ("file_name", "seq")
        ]
        records_df = records_df.withColumn("_split", col("seq.split"))
        # The window runs over one row per split, not over individual records.
        cumulative_window = Window.partitionBy("file_name").orderBy("_split")
        offsets_df = records_df.groupBy("file_name", "_split").agg(
            (F.sum(count("*")).over(cumulative_window) - F.max("seq.row")).alias(
                "_shift"
            )
        )
        record_no = (col("seq.row") + col("_shift")).alias("record_no")
        joined_df = lookup(records_df, offsets_df, ["file_name", "_split"])
        return joined_df.select("file_name", record_no, *data_cols)

    def read_by_name(self, columns: Sequence[str] = POS_HEADER) -> DataFrame:
        """Return ``file_name`` and ``columns`` as strings, resolved from each CSV file's header."""
        for file_name, missing_cols in self.missing_columns(columns).items():
            logger.warning(
                "Skipping %s: its header lacks %s", file_name, ", ".join(missing_cols)
            )
        return self._delimited.read_by_name(columns)

    @property
    def _has_headers(self) -> bool:
        return self.file_format == "csv" and self.header

    @property
    def _time_formats(self) -> dict[str, str]:
        return dict.fromkeys(
            ("timestampFormat", "timestampNTZFormat"), self.timestamp_format
        )

    def _csv_record(self) -> Column:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        if schema is None:
            first_header = next(filter(None, self._delimited.headers.values()), [""])
            valid_mask = (
                self.header and name and first_header.count(name) == 1
                for name in first_header
            )
            schema = text_schema(
                [
                    first_header[i] if valid else f"_c{i}"
                    for i, valid in enumerate(valid_mask)
                ]
            )
        return Dialect(self.separator).parse(col("value"), schema, **self._time_formats)

    def _scan(self) -> DataFrame:
        """Read records from files that have no header line."""
        paths = ensure_readable_paths(self.spark, self.files)
        if self.file_format != "csv":
            return self.spark.read.load(
                paths, self.file_format, self.schema, **self._time_formats
            )
        lines_df = self.spark.read.text(paths).where(is_non_blank(col("value")))
        return lines_df.select(self._csv_record().alias("record")).select("record.*")
