"""List a folder's data files, including those that Spark's readers treat as hidden."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode, when

from offerpath.checks import InputError
from offerpath.storage import Entry, Storage, literal_path
from offerpath.workspace import new_scratch_path

# Markers, checksums and incomplete uploads that Spark and Hadoop write alongside data files.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|\..*\.crc|.*\._COPYING_"
)

# Prefix added to the name of a hidden file's copy so that Spark will read it.
_UNHIDDEN_PREFIX = "revealed~"


def decode_path(encoded: Column) -> Column:
    """Decode a percent-encoded path or file name from a file scan's ``_metadata``."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def scanned_file_name() -> Column:
    """Return the original name of each row's source file as ``file_name``."""
    name = col("_metadata.file_name")
    original_name = when(
        name.startswith(_UNHIDDEN_PREFIX), substr(name, lit(len(_UNHIDDEN_PREFIX) + 1))
    )
    return decode_path(original_name.otherwise(name)).alias("file_name")


def _is_data_file(entry: Entry) -> bool:
    return not entry.is_folder and not _NON_DATA_FILE_PATTERN.fullmatch(entry.name)


def _is_hidden(entry: Entry) -> bool:
    return entry.name.startswith(("_", "."))


def list_data_files(
    spark: SparkSession, path: str | None, extension: str | None = None
) -> list[Entry]:
    """List data files at a file or folder path by name, non-recursively. Raises if none exist."""
    if not path:
        raise InputError("No input path was given")
    storage = Storage(spark)
    if not storage.exists(str(path)):
        raise InputError(f"The input path {path} does not exist")
    suffix = f".{extension.removeprefix('.')}" if extension else ""
    files = [
        e
        for e in storage.entries(str(path))
        if _is_data_file(e) and e.name.endswith(suffix)
    ]
    if not files:
        raise InputError(
            f"The folder {path} holds no {suffix + ' ' if suffix else ''}files"
        )
    return files


def copy_hidden_files(
    spark: SparkSession, files: Iterable[Entry], folder: str
) -> list[str]:
    """Copy data files whose names start with "_" or "." to ``folder``, skipping existing copies.

    Spark ignores such files even when given their explicit paths. Returns the paths of the copies.
    """
    storage = Storage(spark)
    hidden_files = [
        entry for entry in files if _is_hidden(entry) and _is_data_file(entry)
    ]
    target_paths = {
        entry.path: f"{folder}/{_UNHIDDEN_PREFIX}{entry.name}" for entry in hidden_files
    }
    storage.copy_all(
        {src: dst for src, dst in target_paths.items() if not storage.exists(dst)}
    )
    return list(target_paths.values())


def ensure_readable_paths(spark: SparkSession, files: list[Entry]) -> list[str]:
    """Return Spark-readable paths for all ``files``, copying hidden ones to a scratch folder."""
    readable_paths = [entry.path for entry in files if not _is_hidden(entry)]
    if len(readable_paths) < len(files):
        readable_paths += copy_hidden_files(spark, files, new_scratch_path(spark))
    return list(map(literal_path, readable_paths))
