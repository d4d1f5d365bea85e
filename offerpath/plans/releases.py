"""Ingest model releases from CSV files and merge them into the live model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerpath.checks import InputError
from offerpath.operators.joins import lookup
from offerpath.operators.policy import MODEL_COLUMNS
from offerpath.plans.reports import set_aside
from offerpath.sources.models import (
    get_valid_records,
    read_model_records,
    get_rejected_records,
)
from offerpath.sources.tables import Table
from offerpath.workspace import materialise, scratch_scope


def validate_model_files(
    spark: SparkSession, path: str, quarantine_path: str, *, strict: bool = False
) -> DataFrame:
    """Parse model files once, quarantine invalid records and return all records with a ``status``.

    With ``strict``, a value that is not a finite number fails the job instead.
    """
    records = materialise(read_model_records(spark, path))
    if strict:
        invalid_row = records.where(
            col("value_text").isNotNull() & col("value").isNull()
        ).first()
        if invalid_row:
            raise InputError(
                f"{invalid_row.file_name} has a value that is no number: {invalid_row.value_text!r}"
            )
    set_aside(
        get_rejected_records(records), quarantine_path, "model records were rejected"
    )
    return records


def import_release(
    spark: SparkSession,
    path: str,
    table_path: str,
    quarantine_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the table at ``table_path`` with the valid model records. Return all records."""
    records = validate_model_files(spark, path, quarantine_path, strict=strict)
    Table(spark, table_path).replace(get_valid_records(records))
    return records


class LiveModel:
    """The model currently being served, with each row's ``origin``. Updates are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = Table(spark, f"{folder}/model")
        self.quarantine_path = f"{folder}/quarantine"

    def read(self) -> DataFrame:
        return self._table.read()

    def store(self, model: DataFrame) -> None:
        """Replace the entire live model."""
        self._table.replace(model.select(*MODEL_COLUMNS, lit("live").alias("origin")))

    def publish(self, release_path: str) -> None:
        """Replace all rows for each premise that has a valid record in the release."""
        with scratch_scope(self._spark):
            records = validate_model_files(
                self._spark, release_path, self.quarantine_path
            )
            release = get_valid_records(records).withColumn("origin", lit("release"))
            updated_premises = release.select("premise").distinct()
            unchanged_rows = lookup(
                self.read(), updated_premises, ["premise"], "left_anti"
            )
            self._table.replace(unchanged_rows.unionByName(release))
