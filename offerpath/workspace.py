"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results that are read more than once are written there as Parquet. This truncates
their lineage, protects them from executor loss, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from offerpath.checks import InputError
from offerpath.storage import Storage, TemporaryFolder, literal_path

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerpath-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder. Its contents are not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/offerpath-jobs/{job_name}-{uuid.uuid4().hex}"


def _create_scratch_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return Storage(spark).temporary_folder(f"{shared}/offerpath-scratch")


_session_scratch = cache(_create_scratch_folder)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_scratch.get() or _session_scratch(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    return _get_scratch_folder(spark).new_entry()[0]


def materialise(
    df: DataFrame, session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Compute ``df`` once and return a scan of the result, in ``session`` if one is given.

    ``options`` are passed to the Parquet writer. The files are deleted by `release`, or when the
    enclosing `scratch_scope` exits (the application, if there is no scope).
    """
    spark = session or df.sparkSession
    path, cleanup = _get_scratch_folder(spark).new_entry()
    df.write.options(**options).parquet(path)
    materialised_df = spark.read.schema(df.schema).parquet(literal_path(path))
    _cleanup_callbacks[materialised_df] = cleanup
    return materialised_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files of `materialise` results that are no longer needed. Ignore other inputs."""
    for df in dfs:
        if df is not None and df in _cleanup_callbacks:
            _cleanup_callbacks.pop(df)()


def replace_materialised(previous_df: DataFrame | None, df: DataFrame) -> DataFrame:
    """Materialise the next iteration's DataFrame and release the previous one."""
    materialised_df = materialise(df)
    release(previous_df)
    return materialised_df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the planner recognises as an empty relation."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialise` output on exit, so long-running jobs don't accumulate it."""
    scratch = _create_scratch_folder(spark, get_shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()
