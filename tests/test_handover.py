import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from offerpath.checks import InputError
from offerpath.plans.handover import ModelExporter
from offerpath.plans.stages import build_training_pipeline
from offerpath.sources.exports import CsvFolder
from tests.support import assert_rows, write_files


def read_csv_records(folder: Path) -> list[dict]:
    file_contents = (
        path.read_bytes().decode() for path in sorted(folder.rglob("*.csv"))
    )
    return [
        record
        for content in file_contents
        for record in csv.DictReader(content.split("\r\n"))
    ]


def test_retraining_overwrites_model_directly_in_output_directory(spark, tmp_path):
    first_input = write_files(
        tmp_path / "first", {"1.csv": "t|i|k\n1|A|-1\n1|B|-1\n1|C|-1\n"}
    )
    second_input = write_files(
        tmp_path / "second", {"1.csv": 't|i|k\n1|"X,\\"1"|-1\n1|Y|-1\n'}
    )
    model_dir = tmp_path / "model"
    exporter = ModelExporter(spark, build_training_pipeline(depth=2), str(model_dir))
    exporter.train(first_input)
    previous_snapshot = exporter.snapshot()
    previous_files = set(model_dir.rglob("*part-*"))
    exporter.train(second_input)
    assert read_csv_records(model_dir) == [
        {"premise": 'X,"1', "conclusion": "Y", "value": "1.0"}
    ]
    assert all(
        entry.is_file() and entry not in previous_files for entry in model_dir.iterdir()
    )
    assert_rows(previous_snapshot, [("A", "B", 1.5), ("B", "C", 1.0)])
    assert_rows(exporter.snapshot(), [('X,"1', "Y", 1.0)])


def test_failed_export_preserves_previous_export(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    folder.replace(spark.range(1))
    failing_df = spark.range(0, 1, 1, 1).select(
        "id", raise_error("broken row").cast("int")
    )
    with pytest.raises(Exception, match="broken row"):
        folder.replace(failing_df)
    assert read_csv_records(tmp_path) == [{"id": "0"}]
    assert (tmp_path / "_SUCCESS").exists()
    folder.replace(spark.range(0))
    assert read_csv_records(tmp_path) == []


def test_export_rejects_unmanaged_files_and_leaves_them_intact(spark, tmp_path):
    write_files(tmp_path, {"theirs.csv": "id\r\n7\r\n"})
    with pytest.raises(InputError, match="theirs.csv"):
        CsvFolder(spark, str(tmp_path)).replace(spark.range(1))
    assert read_csv_records(tmp_path) == [{"id": "7"}]
