"""Run this package's NumPy and Arrow code inside Spark tasks."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerpath.storage import Storage
from offerpath.workspace import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_step_caches = []


def step_cache(load: Callable) -> Callable:
    """Cache the latest result of ``load`` across a worker's tasks until it runs another step."""
    cached = lru_cache(maxsize=1)(load)
    _step_caches.append(cached)
    return cached


def _release_unused_memory() -> None:
    """Return unused memory to the OS; the Arrow and libc allocators otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


@lru_cache(maxsize=1)
def _enter_step(step: uuid.UUID) -> None:
    """Clear caches and free memory from earlier steps, since workers live as long as the executor."""
    for cached in _step_caches:
        cached.cache_clear()
    _release_unused_memory()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship the package to the executors once per application, so they don't need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files("offerpath"), "offerpath"):
            archive.writestr(name, source)
    spark = SparkSession.active()
    storage = Storage(spark)
    folder = storage.temporary_folder(f"{get_shared_folder(spark)}/offerpath-code")
    path = f"{folder.path}/offerpath-{uuid.uuid4().hex}.zip"
    storage.write_bytes(path, buffer.getvalue())
    context.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with ``schema``.

    ``func`` yields each output batch as a dict of columns. Missing columns are filled with nulls.
    """
    _ship_package(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    step = uuid.uuid4()

    def map_partition(batches: Batches) -> Batches:
        _enter_step(step)
        for columns in func(batches):
            if num_rows := len(next(iter(columns.values()), ())):
                nulls = {
                    f.name: pa.nulls(num_rows, f.type)
                    for f in arrow_schema
                    if f.name not in columns
                }
                yield pa.RecordBatch.from_pydict(columns | nulls, arrow_schema)
                pa.default_memory_pool().release_unused()
        _release_unused_memory()

    return df.mapInArrow(map_partition, spark_schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument."""
    _ship_package(SparkSession.active().sparkContext)
    step = uuid.uuid4()

    def call(*arrays: pa.Array) -> pa.Array:
        _enter_step(step)
        result = func(*arrays)
        _release_unused_memory()
        return result

    return arrow_udf(call, return_type)
