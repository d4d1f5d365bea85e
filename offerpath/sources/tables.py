"""Parquet tables supporting overwrite, append and upsert, with each load applied exactly once."""

import hashlib
import posixpath
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, sha2
from pyspark.sql.types import StructType

from offerpath.checks import InputError
from offerpath.operators.joins import lookup
from offerpath.sources.versions import Version, VersionedFolder
from offerpath.storage import Storage, literal_path
from offerpath.workspace import create_empty_df

_DELETED_COLUMN = "_deleted"
_PARTITION_COLUMN = "partition_key"
_SLICE_COLUMN = "slice"
_MAX_PARTS = 16


class Table:
    """A versioned Parquet table. With a DDL ``schema``, it reads as empty before any write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.versions = VersionedFolder(spark, path)
        self._spark = spark
        self._schema = schema

    def exists(self) -> bool:
        return bool(self.versions.history())

    def loads(self) -> set[str]:
        """Return the IDs of the committed loads."""
        return {version.load for version in self.versions.history() if version.load}

    def replace(self, df: DataFrame, load_id: str = "") -> None:
        """Overwrite the table with ``df``."""
        self.versions.commit(self._writer(df), df.schema, whole=True, load=load_id)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` unless ``load_id`` has already been committed."""
        if not load_id:
            raise InputError(
                "A load needs a name, by which a repeat of it is recognised"
            )
        self.versions.commit(self._writer(df), df.schema, whole=False, load=load_id)

    def compact(self, max_parts: int = _MAX_PARTS) -> None:
        """Compact the table into one version if it has more than ``max_parts`` live versions."""
        if len(self.versions.live()) > max_parts:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self.scan(self.versions.live())

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the rows written by the given loads."""
        return self.scan(
            [version for version in self.versions.history() if version.load in load_ids]
        )

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows in the given versions."""
        if versions:
            return self._scan_folders(
                [version.folder for version in versions], versions[-1]
            )
        if self._schema is None:
            raise InputError(f"Nothing has been published at {self.versions.path}")
        return create_empty_df(self._spark, StructType.fromDDL(self._schema))

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        return df.write.parquet

    def _scan_folders(
        self, folders: Sequence[str], latest_version: Version
    ) -> DataFrame:
        reader = self._spark.read.schema(self.versions.schema_of(latest_version))
        return reader.parquet(*map(literal_path, folders), recursiveFileLookup=True)


class SlicedTable(Table):
    """A `Table` whose writes are partitioned into slices by the integer expression ``slice_expr``.

    Reading specific slices prunes all other data files, regardless of the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_expr: Column,
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._slice_of = slice_expr

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        sliced_df = df.withColumn(_SLICE_COLUMN, self._slice_of).hint(
            "rebalance", _SLICE_COLUMN
        )
        return sliced_df.write.partitionBy(_SLICE_COLUMN).parquet

    def slices_of(self, df: DataFrame) -> set[int]:
        """Return the distinct slice IDs of the rows in ``df``."""
        return {row[0] for row in df.select(self._slice_of).distinct().collect()}

    def read_slices(
        self, slice_ids: Collection[int], load_ids: Collection[str] = ()
    ) -> DataFrame:
        """Read the given slices from the current snapshot, or from ``load_ids`` if provided."""
        history = self.versions.history()
        versions = (
            [v for v in history if v.load in load_ids]
            if load_ids
            else self.versions.live()
        )
        if not versions:
            return self.scan(versions)
        requested = {
            (posixpath.basename(v.folder), f"{_SLICE_COLUMN}={n}")
            for v in versions
            for n in slice_ids
        }
        folders = Storage(self._spark).matching(
            f"{literal_path(self.versions.path)}/*/{_SLICE_COLUMN}=*"
        )
        matched_folders = [
            folder for folder in folders if tuple(folder.split("/")[-2:]) in requested
        ]
        return self._scan_folders(matched_folders, versions[-1])


class KeyedTable:
    """A merge-on-read table with one row per key. Each load writes only the rows it changes.

    Reads return the latest row per key. Compaction runs once live versions exceed ``max_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = _MAX_PARTS,
    ):
        self.keys = list(keys)
        self._changes = Table(spark, path, f"{schema}, {_DELETED_COLUMN} boolean")
        self._max_parts = max_parts

    def loads(self) -> set[str]:
        """Return the IDs of the committed loads."""
        return self._changes.loads()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``only`` on the key columns it has."""
        live_versions = self._changes.versions.live()
        version_dfs = [
            self._changes.scan([v]).withColumn("_version", lit(v.number))
            for v in live_versions
        ]
        df = (
            reduce(DataFrame.unionByName, version_dfs)
            if version_dfs
            else self._changes.scan([])
        )
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            df = lookup(df, only.select(*join_keys), join_keys, "left_semi")
        if len(live_versions) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(dedup_window))
            df = df.where(col("_age") == 1)
        return df.where(~col(_DELETED_COLUMN)).drop(_DELETED_COLUMN, "_version", "_age")

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows inserted, updated or deleted by the given load."""
        return self._changes.read_loads(load_id).drop(_DELETED_COLUMN)

    def upsert(
        self, df: DataFrame, load_id: str, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), deleting keys whose rows match ``delete_where``."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._changes.append(df.withColumn(_DELETED_COLUMN, is_deleted), load_id)
        if len(self._changes.versions.live()) > self._max_parts:
            self._changes.replace(self.read().withColumn(_DELETED_COLUMN, lit(False)))

    def add(self, increments_df: DataFrame, load_id: str) -> None:
        """Add the values of each non-key column to the stored totals."""
        value_cols = [name for name in increments_df.columns if name not in self.keys]
        totals_df = (
            self.read(only=increments_df)
            .unionByName(increments_df)
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in value_cols))
        )
        self.upsert(totals_df, load_id)


class PartitionedTable:
    """A table partitioned by ``column``. Partitions can be read and overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._column = column

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, whole=True)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, whole=False)

    def read(self) -> DataFrame:
        return self._scan(None)

    def read_partition(self, value: str | None) -> DataFrame:
        """Read the partition for ``value`` without scanning other partitions."""
        digest = "none" if value is None else hashlib.sha256(value.encode()).hexdigest()
        return self._scan(f"{_PARTITION_COLUMN}={digest}")

    def _write(self, df: DataFrame, whole: bool) -> None:
        # Hash to avoid path collisions: null vs "", and "Web" vs "web" on case-insensitive storage.
        digest = coalesce(sha2(self._column, 256), lit("none"))
        writer = df.withColumn(_PARTITION_COLUMN, digest).write.partitionBy(
            _PARTITION_COLUMN
        )
        self._versions.commit(writer.parquet, df.schema, whole=whole)

    def _scan(self, only: str | None) -> DataFrame:
        schema = self._versions.schema_of(self._versions.newest())
        storage = Storage(self._spark)
        latest_paths = {
            entry.name: literal_path(entry.path)
            for version in self._versions.live()
            for entry in storage.entries(version.folder)
            if entry.is_folder and only in (None, entry.name)
        }
        return self._spark.read.schema(schema).parquet(*latest_paths.values())
