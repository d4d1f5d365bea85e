"""Tests for log folders, model files and CSV exports. All data, valid or malformed, is synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from offerpath.checks import InputError
from offerpath.sources.archive import restore_files
from offerpath.sources.exports import export_csv, import_csv
from offerpath.sources.logs import LogFolder
from offerpath.sources.models import export_model, import_model, read_model_records
from tests.support import (
    INFINITY,
    MODEL_SCHEMA,
    NAN,
    assert_rows,
    create_df,
    settings,
    write_files,
)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "007",
        "#hash",
        "a,b",
        "a|b",
        "null",
        "é",
        "é",
        "🧺",
        "x" * 9000,
    ),
    *(
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "end,\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\t",
    ),
]


@pytest.fixture
def logs(tmp_path):
    return write_files(
        tmp_path / "till logs [1]",
        {
            "1 a+b%20.csv": 'transactID|itemID|transType\nt|007|-1\n\n  \nt|"a|\\"b"|-1|more\nt\n',
            "2.csv": 'transType|itemID|transactID|itemID\n1| x |""|second\n',
            "3.CSV": "transactID|itemID|transType\nu|a\\1|-1\ntransactID|itemID|transType\n",
            "4.csv": "transactID|itemID\nv|y\n",
            "5.csv": "transactID|itemID|transType\n",
            "6.csv": "",
            "_SUCCESS": "",
            "old/7.csv": "transactID|itemID|transType\nold|z|-1\n",
            "run=2/8.csv": "transactID|itemID|transType\nrerun|z|-1\n",
        },
    )


def test_folder_is_read_by_position_using_first_header(spark, logs):
    records_df = LogFolder(spark, logs, separator="|").read_numbered()
    assert records_df.columns == [
        "file_name",
        "record_no",
        "transactID",
        "itemID",
        "transType",
    ]
    expected = [
        ("1 a+b%20.csv", 1, "t", "007", "-1"),
        ("1 a+b%20.csv", 2, "t", 'a|"b', "-1"),
        ("1 a+b%20.csv", 3, "t", None, None),
        ("2.csv", 1, "1", " x ", None),
        ("3.CSV", 1, "u", "a\\1", "-1"),
        ("3.CSV", 2, "transactID", "itemID", "transType"),
        ("4.csv", 1, "v", "y", None),
    ]
    assert_rows(records_df, expected)


def test_read_by_name_uses_each_file_header_and_logs_skipped_files(spark, logs, caplog):
    records_df = LogFolder(spark, logs, separator="|", extension="csv").read_by_name()
    expected = [
        ("t", "007", "-1"),
        ("t", 'a|"b', "-1"),
        ("t", None, None),
        (None, " x ", "1"),
    ]
    assert_rows(records_df.drop("file_name"), expected)
    assert "Skipping 4.csv: its header lacks transType" in caplog.text


def test_strict_mode_rejects_mismatched_headers(spark, logs):
    with pytest.raises(InputError, match="2.csv, 4.csv"):
        LogFolder(spark, logs, separator="|", strict=True).read()


def test_invalid_input_paths_raise_descriptive_errors(spark, logs, tmp_path):
    subfolder_only_path = write_files(tmp_path / "empty", {"old/1.csv": "a\n"})
    for path, extension, message in [
        ("", None, "No input path"),
        (f"{logs}/nowhere", None, "does not exist"),
        (subfolder_only_path, None, "holds no files"),
        (logs, "dat", "holds no .dat files"),
    ]:
        with pytest.raises(InputError, match=message):
            LogFolder(spark, path, extension=extension).read()


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    line_counts = {"a.csv": 300, "b.csv": 2000}
    files = {
        name: "\n".join(["line", *map(str, range(1, n + 1))])
        for name, n in line_counts.items()
    }
    folder = LogFolder(spark, write_files(tmp_path, files), schema="line int")
    expected = [
        (name, line) for name, n in line_counts.items() for line in range(1, n + 1)
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        ordered_df = folder.read_in_order()
        numbered_df = folder.read_numbered()
    assert [row[:2] for row in ordered_df.orderBy("seq").collect()] == expected
    assert_rows(numbered_df, [(name, line, line) for name, line in expected])


def test_invalid_timestamp_becomes_null_without_dropping_row(spark, tmp_path):
    text = "good,30.03.2025 02:30\nunreal,30.02.2025 10:00\nother,2025-03-30 02:30:00\nshort\n"
    folder = LogFolder(
        spark,
        write_files(tmp_path, {"log.dat": text}),
        header=False,
        schema="item string, at timestamp_ntz",
        timestamp_format="dd.MM.yyyy HH:mm",
    )
    null_ts_rows = [("unreal", None), ("other", None), ("short", None)]
    assert_rows(
        folder.read().drop("file_name"),
        [("good", datetime(2025, 3, 30, 2, 30)), *null_ts_rows],
    )


def test_default_timestamp_format_requires_exact_match(spark, tmp_path):
    invalid_timestamps = [
        " 2025-01-06 10:00:00",
        "2025-01-06 10:00:00 ",
        "2025-1-6 10:00:00",
    ]
    invalid_timestamps += [
        "2025-01-06T10:00:00",
        "2025-01-06 24:00:00",
        "2025-01-06 10:00:00.5",
    ]
    path = write_files(
        tmp_path, {"log.dat": "\n".join(f"#x,{ts}" for ts in invalid_timestamps)}
    )
    records_df = LogFolder(
        spark, path, header=False, schema="item string, at timestamp_ntz"
    ).read()
    assert_rows(records_df, [("log.dat", "#x", None)] * len(invalid_timestamps))


def test_model_records_are_assigned_validation_status(spark, tmp_path):
    valid_values = {"1.5": 1.5, " -2E-3 ": -0.002, '"+.5"': 0.5, "7.": 7.0}
    invalid_values = ['"0,75"', "NaN", "Infinity", "1e999", "1d", "0x1p3", "n/a", " "]
    lines = [
        f'{value},ignored,"say ""b""", a' for value in [*valid_values, *invalid_values]
    ]
    files = {
        "1.csv": "\n".join(["value,note,conclusion,premise", *lines]),
        "2.csv": "premise,conclusion,value\r\nA,B,1\r\nA,B,1\r\n\r\nA,B\r\n,B,1\r\n",
    }
    records_df = read_model_records(spark, write_files(tmp_path, files))
    expected = [(" a", 'say "b"', value, "ok") for value in valid_values.values()]
    expected += [(" a", 'say "b"', None, "bad_value")] * len(invalid_values) + [
        ("A", "B", 1.0, "ok")
    ] * 2
    expected += [("A", "B", None, "missing_field"), (None, "B", 1.0, "missing_field")]
    assert_rows(records_df.select("premise", "conclusion", "value", "status"), expected)


def test_model_import_fails_on_missing_column_or_invalid_number(spark, tmp_path):
    files = {
        "short.csv": "premise,value\nA,1\n",
        "bad.csv": "premise,conclusion,value\nA,B,n/a\n",
    }
    folder = write_files(tmp_path, files)
    with pytest.raises(InputError, match="short.csv lacks conclusion"):
        import_model(spark, folder)
    with pytest.raises(PySparkException, match="not a number: n/a"):
        import_model(spark, f"{folder}/bad.csv").collect()


def test_model_round_trip_is_lossless_and_replaces_previous_export(spark, tmp_path):
    values = [
        0.1 + 0.2,
        1e-4,
        5e-324,
        -0.0,
        1.7976931348623157e308,
        NAN,
        INFINITY,
        -INFINITY,
    ]
    rows = [
        (text, text, values[n % len(values)]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    export_model(create_df(spark, MODEL_SCHEMA, [("old", "model", 1.0)]), str(tmp_path))
    export_dir = export_model(
        create_df(spark, MODEL_SCHEMA, rows).coalesce(1), str(tmp_path)
    )
    (csv_path,) = Path(export_dir).glob("*.csv")
    for path in (tmp_path, csv_path):
        imported_rows = import_model(spark, str(path)).collect()
        assert sorted(repr(tuple(row)) for row in imported_rows) == sorted(
            map(repr, rows)
        )


def test_exports_are_readable_by_standard_csv_parser(spark, tmp_path):
    model_df = create_df(
        spark, MODEL_SCHEMA, [(text, "B", 0.5) for text in ["A", *EDGE_CASE_TEXTS]]
    )
    (csv_path,) = Path(export_model(model_df.coalesce(1), str(tmp_path))).glob("*.csv")
    assert csv_path.read_bytes().startswith(b"premise,conclusion,value\r\nA,B,0.5\r\n")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        premises = [record["premise"] for record in csv.DictReader(csv_file)]
    assert premises == ["A", *EDGE_CASE_TEXTS]


def test_csv_round_trip_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    ts = datetime(2025, 3, 30, 2, 30, 0, 123456)
    rows = [(text, True, date(2025, 1, 6), ts, text) for text in EDGE_CASE_TEXTS] + [
        (None,) * 5
    ]
    df = create_df(
        spark, "a string, flag boolean, day date, at timestamp_ntz, z string", rows
    )
    export_csv(df, str(tmp_path))
    assert_rows(import_csv(spark, str(tmp_path), df.schema), rows)


def test_single_column_export_round_trips_and_rejects_nulls(spark, tmp_path):
    rows = [(text,) for text in EDGE_CASE_TEXTS]
    export_csv(create_df(spark, "title string", rows), str(tmp_path))
    with pytest.raises(InputError, match="blank line"):
        export_csv(create_df(spark, "title string", [("a",), (None,)]), str(tmp_path))
    assert_rows(import_csv(spark, str(tmp_path), "title string"), rows)


def test_csv_export_rejects_nested_columns(spark, tmp_path):
    with pytest.raises(InputError, match="nested columns: basket"):
        export_csv(create_df(spark, "id int, basket array<string>", []), str(tmp_path))


def test_restores_files_from_archived_lines(spark, tmp_path):
    schema = "folder string, file_name string, line_no bigint, line string"
    lines = [
        ("in/run=2", "a b.csv", n, str(n) if n % 7 else "") for n in range(500, 0, -1)
    ]
    restore_files(
        create_df(spark, schema, [*lines, ("in", "c", 1, "é")]), str(tmp_path)
    )
    assert (tmp_path / "in/run=2/a b.csv").read_text().splitlines() == [
        r[3] for r in lines[::-1]
    ]
    assert (tmp_path / "in/c").read_text(encoding="utf-8") == "é\n"
    with pytest.raises(InputError, match="stay below"):
        restore_files(create_df(spark, schema, [("..", "c", 1, "x")]), str(tmp_path))


def test_restores_hundreds_of_archived_files(spark, tmp_path):
    lines = [(f"{n}.csv", 1, str(n)) for n in range(300)]
    restore_files(
        create_df(spark, "file_name string, line_no int, line string", lines),
        str(tmp_path),
    )
    assert all((tmp_path / name).read_text() == f"{line}\n" for name, _, line in lines)


def test_reads_hidden_files_and_treats_only_first_line_as_header(spark, tmp_path):
    header = "transactID|itemID|transType\n"
    files = {
        "_2.csv": f"{header}\t\nt|A|-1\n",
        ".2.csv": f"{header}t|B|-1\n",
        "3.csv": f"\n{header}t|C|-1\n",
        "_SUCCESS": "marker",
    }
    folder = LogFolder(spark, write_files(tmp_path, files), separator="|")
    rows_with_header = [(".2.csv", 1, "t", "B", "-1"), ("_2.csv", 1, "\t", None, None)]
    rows_with_header += [("_2.csv", 2, "t", "A", "-1")]
    rows_without_header = [
        ("3.csv", 1, "transactID", "itemID", "transType"),
        ("3.csv", 2, "t", "C", "-1"),
    ]
    assert_rows(folder.read_numbered(), rows_with_header + rows_without_header)
    assert_rows(
        folder.read_by_name(),
        [(name, *fields) for name, _, *fields in rows_with_header],
    )
    assert folder.differing_headers() == {"3.csv": []}
    assert (
        LogFolder(spark, str(tmp_path), separator="|", header=False).read().count() == 7
    )


def test_records_and_headers_are_read_in_single_pass(spark, tmp_path):
    path = write_files(tmp_path, {"1.csv": "a\n1\n2\n", "2.csv": "b\n3\n"})
    folder = LogFolder(spark, path, schema="n int")
    records_df = folder.read_in_order(keep=col("n") > 1)
    write_files(tmp_path, {"1.csv": "", "2.csv": ""})
    assert folder.differing_headers() == {"2.csv": ["b"]}
    assert_rows(records_df.select("n"), [(2,), (3,)])


@pytest.mark.parametrize("line", ["A,B,", "A"])
def test_model_import_fails_on_missing_value(spark, tmp_path, line):
    folder = write_files(tmp_path, {"model.csv": f"premise,conclusion,value\n{line}\n"})
    with pytest.raises(PySparkException, match="it is missing"):
        import_model(spark, folder).collect()


def test_export_is_readable_from_root_or_version_directory(spark, tmp_path):
    rows = [("a\nb", "c\r\nd", float(n)) for n in range(5)]
    export_dir = export_model(
        create_df(spark, MODEL_SCHEMA, rows).repartition(9), str(tmp_path)
    )
    assert max(tmp_path.glob("v*/_SUCCESS")).parent == Path(export_dir)
    for path in (str(tmp_path), export_dir):
        assert_rows(
            read_model_records(spark, path).select("premise", "conclusion", "value"),
            rows,
        )
    assert_rows(
        import_model(
            spark, export_model(create_df(spark, MODEL_SCHEMA, []), str(tmp_path))
        ),
        [],
    )
