"""Retrain from log folders and export the current model as plain CSV."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from offerpath.operators.transactions import LOG_COLUMNS
from offerpath.plans.stages import get_fitted_values
from offerpath.sources.delimited import text_schema
from offerpath.sources.exports import CsvFolder
from offerpath.sources.logs import POS_SEPARATOR, LogFolder
from offerpath.sources.models import import_model
from offerpath.workspace import materialise, scratch_scope


class ModelExporter:
    """Refits a ``pipeline`` on each run and overwrites the previous model in a `CsvFolder`.

    The pipeline receives the files' first three fields and a ``seq`` based on file name and line.
    """

    def __init__(self, spark: SparkSession, pipeline: Pipeline, model_path: str):
        self._spark = spark
        self._chain = pipeline
        self._folder = CsvFolder(spark, model_path)

    def train(self, import_folder: str) -> None:
        """Train on the files in a folder (non-recursive). On failure, keep the previous model."""
        schema = text_schema(list(LOG_COLUMNS))
        logs = LogFolder(
            self._spark, import_folder, separator=POS_SEPARATOR, schema=schema
        )
        with scratch_scope(self._spark):
            self._folder.replace(
                get_fitted_values(self._chain.fit(logs.read_in_order()))
            )

    def snapshot(self) -> DataFrame:
        """Read the whole model path in strict mode into a snapshot unaffected by later training."""
        return materialise(import_model(self._spark, self._folder.path))
