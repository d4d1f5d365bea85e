"""Export and import flat tables as CSV with a header, commas, doubled quotes and CRLF endings.

An export is a versioned folder, so reruns replace it atomically and readers never see partial data.
External tools can find the current files in the highest-numbered folder containing ``_SUCCESS``.
Use `CsvFolder` for tools that need the files directly at a fixed path.
"""

import csv
import io
import posixpath
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    explode,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import AtomicType, DataType, StructType

from offerpath.checks import InputError
from offerpath.sources.delimited import Dialect, row_index_in_partition
from offerpath.sources.versions import VersionedFolder
from offerpath.storage import Storage, literal_path

EXPORT_DIALECT = Dialect(escape='"', multi_line=True)

_SUCCESS_MARKER = "_SUCCESS"
_LINE_END = "\r\n"
_NEEDS_QUOTES = r'[",\r\n]|^[\x00- ]*$'
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multi-line CSV files are not splittable, so keep each file small enough for a single task.
_MAX_RECORDS_PER_FILE = 2_000_000


def _format_csv_field(value: Column, data_type: DataType) -> Column:
    """Format a value as CSV. Null becomes an empty field, and an empty string a pair of quotes."""
    text = value.cast("string")
    if data_type.typeName() in ("timestamp", "timestamp_ntz"):
        text = when(value.isNotNull(), to_csv(struct(value), _TIME_FORMATS))
    elif data_type.typeName() in ("string", "binary"):
        quoted = concat(lit('"'), F.replace(text, lit('"'), lit('""')), lit('"'))
        text = when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)
    return coalesce(text, lit(""))


def _write_csv_files(table: DataFrame, folder: str, stem: str = "part") -> None:
    """Write CSV with the text writer, since Spark's CSV writer alters embedded line breaks."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=_LINE_END).writerow(table.columns)
    header = buffer.getvalue()
    fields = (
        _format_csv_field(table[i], field.dataType)
        for i, field in enumerate(table.schema)
    )
    header_prefix = when(
        row_index_in_partition() % _MAX_RECORDS_PER_FILE == 0, header
    ).otherwise("")
    # The explode stops Spark from numbering a local relation's rows before partitioning them.
    records_df = table.select(explode(array(concat_ws(",", *fields))).alias("record"))
    writer = records_df.select(concat(header_prefix, "record")).write

    storage = Storage(table.sparkSession)
    staging = storage.temporary_folder(f"{folder}/_staging")
    try:
        writer.option("maxRecordsPerFile", _MAX_RECORDS_PER_FILE)
        writer.text(f"{staging.path}/files", compression="none", lineSep=_LINE_END)
        part_files = storage.matching(f"{literal_path(staging.path)}/files/part-*")
        # The first task writes a file even if its partition is empty.
        part_files = part_files if storage.size(part_files[0]) else part_files[1:]
        storage.move_all(
            {path: f"{folder}/{stem}-{i:06d}.csv" for i, path in enumerate(part_files)}
        )
    finally:
        staging.remove()
    if not part_files:
        storage.write_note(f"{folder}/{stem}-000000.csv", header)
    storage.write_note(f"{folder}/{_SUCCESS_MARKER}", "")


def _require_csv_compatible(table: DataFrame) -> None:
    nested_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    if nested_cols:
        raise InputError(f"CSV cannot hold nested columns: {', '.join(nested_cols)}")
    if len(table.columns) == 1 and not table.where(table[0].isNull()).isEmpty():
        raise InputError(
            "CSV cannot hold a null in a table's only column: it is a blank line"
        )


def export_csv(table: DataFrame, path: str) -> str:
    """Write the table in parallel, replacing any previous export. Returns the output folder."""
    _require_csv_compatible(table)
    versions = VersionedFolder(table.sparkSession, path)
    versions.commit(partial(_write_csv_files, table), table.schema, whole=True)
    return versions.newest().folder


class CsvFolder:
    """An unversioned folder containing only the CSV files of the latest export.

    An instance deletes only files it wrote, so it rejects a folder containing any others, including
    those from a previous application. Old files are deleted once all new files are staged, and
    ``_SUCCESS`` is absent during the swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._storage = Storage(spark)
        self._own: set[str] = set()
        self._withdraw: Callable[[], None] = lambda: None

    def replace(self, table: DataFrame) -> None:
        """Write the table in parallel. A failed write leaves the folder unchanged."""
        _require_csv_compatible(table)
        if unmanaged_files := set(self._storage.names(self.path)) - self._own:
            raise InputError(
                f"{self.path} holds {min(unmanaged_files)}, which this job did not write"
            )
        staging = self._storage.temporary_folder(f"{self.path}/_staging")
        try:
            # Unique file names prevent a slow reader from mixing files from two exports.
            _write_csv_files(table, staging.path, f"part-{uuid.uuid4().hex}")
            self._withdraw()
            staged_files = set(self._storage.names(staging.path))
            self._withdraw = self._storage.hand_out(staging, self.path, _SUCCESS_MARKER)
            self._own = staged_files
        finally:
            staging.remove()


def find_latest_export(spark: SparkSession, path: str) -> str | None:
    """Return the CSV folder of the latest export at ``path``, or None if there is none.

    The path of a specific version, as returned by `export_csv`, resolves to that version.
    """
    if not path:
        return None
    if live_versions := VersionedFolder(spark, path).live():
        return live_versions[-1].folder
    path = Storage(spark).qualified(str(path))
    parent_history = VersionedFolder(spark, posixpath.dirname(path)).history()
    return path if any(version.folder == path for version in parent_history) else None


def import_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export, or CSV files in the same format, with the given schema.

    Nulls and empty strings remain distinct. The read fails if a header or field violates the schema.
    """
    # By default, "" is also read as null. Use a null sentinel that matches no real value so that
    # only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        header=True,
        lineSep=_LINE_END,
        **_TIME_FORMATS,
        **EXPORT_DIALECT.options(),
    )
    return reader.csv(literal_path(find_latest_export(spark, path) or str(path)))
