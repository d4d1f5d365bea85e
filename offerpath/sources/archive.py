"""Restore text files from an archive table with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, xxhash64

from offerpath.checks import InputError
from offerpath.storage import Storage, literal_path


def restore_files(lines_df: DataFrame, root: str) -> list[str]:
    """Write each ``line``, in ``line_no`` order, to its file under ``root``.

    Paths are built from the optional ``folder`` column and ``file_name``. Executors write the text,
    with each file in a single task since it can have only one writer; only the paths are collected
    to the driver. Existing files are never overwritten. Returns the sorted relative paths.
    """
    spark = lines_df.sparkSession
    path = concat_ws(
        "/", *(name for name in ("folder", "file_name") if name in lines_df.columns)
    )
    keyed_df = lines_df.select(
        path.alias("path"), xxhash64(path).alias("file_key"), "line_no", "line"
    )
    file_keys = dict(keyed_df.select("path", "file_key").distinct().collect())
    if unsafe_paths := [name for name in file_keys if ".." in name.split("/")]:
        raise InputError(
            f"Archived paths must stay below the target folder: {unsafe_paths}"
        )

    storage = Storage(spark)
    staging = storage.temporary_folder(f"{root}/_staging")
    try:
        (
            keyed_df.repartition(max(1, len(file_keys)), "file_key")
            .sortWithinPartitions("file_key", "line_no")
            .select("file_key", "line")
            .write.partitionBy("file_key")
            .option("maxRecordsPerFile", 0)
            .text(f"{staging.path}/files")
        )
        target_paths = {
            f"file_key={key}": f"{root}/{name}" for name, key in file_keys.items()
        }
        part_files = storage.matching(
            f"{literal_path(staging.path)}/files/file_key=*/part-*"
        )
        storage.move_all(
            {path: target_paths[path.split("/")[-2]] for path in part_files}
        )
    finally:
        staging.remove()
    return sorted(file_keys)
