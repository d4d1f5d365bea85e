"""Export and import models as CSV with the columns ``premise``, ``conclusion`` and ``value``.

A path may be an export from this library, a plain folder of files or a single file. Columns are
resolved from each file's header; extra columns are ignored and duplicate records are preserved.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when

from offerpath.checks import InputError, require_columns
from offerpath.functions.numbers import parse_decimal
from offerpath.operators.policy import MODEL_COLUMNS
from offerpath.sources.delimited import DelimitedFiles
from offerpath.sources.exports import EXPORT_DIALECT, find_latest_export, export_csv
from offerpath.sources.listing import list_data_files

_HEADER = tuple(MODEL_COLUMNS)


def export_model(model_df: DataFrame, path: str) -> str:
    """Write a model as CSV, replacing any previous export. Returns the output folder."""
    require_columns(model_df.schema, MODEL_COLUMNS, "the model")
    return export_csv(model_df.select(*_HEADER), path)


def _read_text_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    export_path = find_latest_export(spark, path)
    dialect = replace(EXPORT_DIALECT, multi_line=multi_line or export_path is not None)
    files = DelimitedFiles(spark, list_data_files(spark, export_path or path), dialect)
    records_df = files.read_by_name(_HEADER)
    if missing := files.missing(_HEADER):
        details = "; ".join(
            f"{name} lacks {', '.join(cols)}" for name, cols in missing.items()
        )
        raise InputError(
            f"Cannot use the model files at {path}: the header of {details}"
        )
    return records_df


def import_model(spark: SparkSession, path: str) -> DataFrame:
    """Read `export_model` output losslessly, including NaN, infinities and empty IDs.

    Reading fails on a missing or non-numeric value. For external files that may contain invalid
    records, use `read_model_records`.
    """
    error_detail = coalesce("value", lit("it is missing"))
    parse_error = raise_error(
        concat(lit("A model value is not a number: "), error_detail)
    )
    value = coalesce(col("value").try_cast("double"), parse_error)
    return _read_text_records(spark, path, multi_line=True).select(
        coalesce("premise", lit("")).alias("premise"),
        coalesce("conclusion", lit("")).alias("conclusion"),
        value.alias("value"),
    )


def read_model_records(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read all records with ``file_name`` and a ``status``: "ok", "missing_field" or "bad_value".

    ``value`` is null unless ``value_text`` is a finite decimal number. External files are read
    line by line unless ``multi_line`` is set, so large files are split across tasks and an
    unmatched quote corrupts only its own record.
    """
    records_df = _read_text_records(spark, path, multi_line).withColumnRenamed(
        "value", "value_text"
    )
    value = parse_decimal(col("value_text"))
    is_incomplete = isnull("premise") | isnull("conclusion") | isnull("value_text")
    status = (
        when(is_incomplete, "missing_field")
        .when(value.isNull(), "bad_value")
        .otherwise("ok")
    )
    return records_df.withColumns({"value": value, "status": status})


def _is_ok() -> Column:
    return col("status") == "ok"


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records from `read_model_records` as a model."""
    return records_df.where(_is_ok()).select(*_HEADER)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid records from `read_model_records` with file name, raw text and status."""
    return records_df.where(~_is_ok()).drop("value")
