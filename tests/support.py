"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerpath.operators.blocks import BLOCK_ROWS_SETTING, SMALL_INPUT_SETTING
from offerpath.queries.index import all_queries
from offerpath.session import build_local_session, session_settings
from offerpath.storage import Storage

LOG_SCHEMA = "transactid string, itemid string, transtype string, seq bigint"
COUNTS_SCHEMA = "antecedent string, consequent string, frequency bigint"
PROBABILITIES_SCHEMA = "antecedent string, consequent string, probability double"
MODEL_SCHEMA = "premise string, conclusion string, value double"
REWARDS_SCHEMA = "state string, reward double"
REQUESTS_SCHEMA = "request_id bigint, state string, amount int"

TINY_BLOCK_SETTINGS = {BLOCK_ROWS_SETTING: 3, SMALL_INPUT_SETTING: 0}

settings = session_settings

NAN = float("nan")
INFINITY = float("inf")


def create_test_session(checkpoint_dir: Path | str) -> SparkSession:
    spark = build_local_session("offerpath-tests")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def get_tables_dir(scale: str) -> str:
    """Return the directory containing the shop tables at the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def database(folder: str) -> "duckdb.DuckDBPyConnection":
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


@contextmanager
def running_queries(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Submit the named queries and yield futures for their rows, keyed by query name.

    Several queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name: str) -> list:
        return all_queries()[name](spark, folder).collect()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids a Python worker for each scan."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_log_df(
    spark: SparkSession, transactions: Mapping[str | None, Iterable[str]]
) -> DataFrame:
    """Create a transaction log with one purchase row per item, in the given order."""
    rows = [
        (transaction_id, item, "-1", seq)
        for transaction_id, items in transactions.items()
        for seq, item in enumerate(items)
    ]
    return create_df(spark, LOG_SCHEMA, rows)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each file's contents to its relative path under the folder and return the folder."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content.encode())
    return str(folder)


class ShuffleBytesCounter:
    """Tracks the shuffle bytes written by a local session since the counter was created."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._before = self._total()

    def shuffled_bytes(self) -> int:
        return self._total() - self._before

    def _total(self) -> int:
        self._context.listenerBus().waitUntilEmpty()
        return self._context.statusStore().executorSummary("driver").totalShuffleWrite()


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def crash_before_commit(table_name: str) -> Iterator[None]:
    """Make writes to the given table fail after the data is written but before the commit."""
    original_write_note = Storage.write_note

    def fail_on_commit(storage: Storage, path: str, text: str) -> None:
        if f"/{table_name}/_commits/" in path:
            raise SimulatedCrash(table_name)
        original_write_note(storage, path, text)

    with patch.object(Storage, "write_note", fail_on_commit):
        yield


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | tuple)]
    float_keys = [(v != v, v if v == v else 0.0) for v in row if isinstance(v, float)]
    return exact_keys, float_keys


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalise_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_equal(left, right)
    ]
    assert not mismatches and len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
        mismatches[:3],
    )
