from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from offerpath.checks import InputError
from offerpath.sources.tables import KeyedTable, PartitionedTable, Table
from offerpath.workspace import materialise, scratch_scope, get_shared_folder
from tests.support import SimulatedCrash, assert_rows, crash_before_commit, create_df

STOCK_SCHEMA = "item string, units bigint"


def test_replace_is_atomic_for_readers(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/stock")
    with pytest.raises(InputError, match="Nothing has been published"):
        table.read()
    table.replace(create_df(spark, STOCK_SCHEMA, [("old", 1)]))
    snapshot_df = table.read()
    with crash_before_commit("stock"), pytest.raises(SimulatedCrash):
        table.replace(create_df(spark, STOCK_SCHEMA, [("unfinished", 2)]))
    assert_rows(table.read(), [("old", 1)])
    table.replace(create_df(spark, STOCK_SCHEMA, [("new", 3)]))
    assert_rows(table.read(), [("new", 3)])
    assert_rows(snapshot_df, [("old", 1)])
    assert [Path(p).name for p in table.versions.superseded_folders()] == [
        "v000001",
        "v000002",
    ]


def test_append_is_idempotent_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), STOCK_SCHEMA)
    assert table.read().collect() == []
    for load_id in ("2025/01/06 10:00", "second", "2025/01/06 10:00"):
        table.append(create_df(spark, STOCK_SCHEMA, [(load_id, 1)]), load_id)
        table.compact(max_parts=1)
    assert len(table.versions.live()) == 1
    assert_rows(table.read(), [("2025/01/06 10:00", 1), ("second", 1)])


def test_upserts_insert_update_and_delete_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["item"], max_parts=2)
    table.upsert(
        create_df(spark, STOCK_SCHEMA, [("a", 1), ("b", 2), (None, 3)]), "first"
    )
    table.upsert(
        create_df(spark, STOCK_SCHEMA, [("a", 0), ("c", 4)]),
        "second",
        col("units") == 0,
    )
    assert_rows(table.read(), [("b", 2), (None, 3), ("c", 4)])
    for load_id in ("third", "fourth", "third"):
        table.add(create_df(spark, STOCK_SCHEMA, [("a", 5), (None, 1)]), load_id)
    assert_rows(table.read(), [("a", 10), ("b", 2), (None, 5), ("c", 4)])
    assert_rows(table.changes("second"), [("a", 0), ("c", 4)])


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "item")
    table.replace(
        create_df(spark, STOCK_SCHEMA, [("web", 1), ("Web", 2), ("", 3), (None, 4)])
    )
    table.replace_partitions(create_df(spark, STOCK_SCHEMA, [("web", 5), ("web", 6)]))
    assert_rows(table.read(), [("web", 5), ("web", 6), ("Web", 2), ("", 3), (None, 4)])
    assert_rows(table.read_partition(None), [(None, 4)])
    assert_rows(table.read_partition(""), [("", 3)])
    table.replace(create_df(spark, STOCK_SCHEMA, [("app", 7)]))
    assert_rows(table.read_partition("web"), [])


def test_scratch_scope_deletes_only_files_written_inside_it(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    unscoped_paths = get_input_paths(materialise(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialise(spark.range(3)))
    shared_folder = urlparse(get_shared_folder(spark)).path
    assert all(
        path.is_relative_to(shared_folder) for path in unscoped_paths + scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession running on a cluster.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
