"""Test that long-running jobs clean up intermediate results and avoid full table scans."""

from pyspark.sql.functions import col

from offerpath.sources.tables import SlicedTable
from offerpath.storage import Storage
from offerpath.workspace import materialise, release, replace_materialised
from tests.support import assert_rows, create_df


def test_cleanup_deletes_only_superseded_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    external_df = spark.read.parquet(f"{tmp_path}/theirs")
    previous_df = materialise(external_df)
    previous_files = previous_df.inputFiles()
    current_df = replace_materialised(previous_df, previous_df.where("id > 1"))
    release(external_df, previous_df, None)
    assert not any(map(Storage(spark).exists, previous_files))
    assert (external_df.count(), current_df.count()) == (3, 1)


def test_files_scanned_per_slice_stay_bounded_as_loads_accumulate(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path), col("day"))
    for day in range(20):
        table.append(create_df(spark, "day int", [(day,), (day + 1,)]), f"load-{day}")
        assert len(table.read_slices({day}).inputFiles()) <= 2
    assert_rows(table.read_slices({7, 99}), [(7,), (7,)])
    assert_rows(table.read_slices({7}, ["load-6"]), [(7,)])
    assert (table.read_slices({99}).count(), table.read().count()) == (0, 40)
