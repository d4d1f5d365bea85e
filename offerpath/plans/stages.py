"""Training steps as ``pyspark.ml`` stages, for use standalone or in any pipeline.

Every stage can be copied with overrides, saved and loaded. Its ``transformSchema`` validates that
the input has the required columns and returns the output schema.
"""

from collections.abc import Mapping
from typing import Any, Self

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from offerpath.checks import InputError, require_columns
from offerpath.operators import transactions, transitions, values
from offerpath.operators.policy import lookup_actions
from offerpath.operators.rewards import Rewards
from offerpath.sources.models import export_model
from offerpath.storage import Storage
from offerpath.workspace import materialise

# Column metadata key that PurchaseFilter uses to pass its order columns to downstream stages.
_ORDER_METADATA_KEY = "offerpath.order"


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept their params as keyword arguments."""

    _defaults: Mapping[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self._defaults)
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)


class _OrderedStage(_Stage):
    orderCols = _param(
        "orderCols",
        "columns that order a transaction's lines; if unset, those of the filter, or else seq",
        TypeConverters.toListString,
    )

    def _order_columns(self, schema: StructType) -> list[str]:
        if self.isDefined(self.orderCols):
            return self.getOrDefault(self.orderCols)
        upstream_orders = (
            field.metadata[_ORDER_METADATA_KEY]
            for field in schema
            if _ORDER_METADATA_KEY in field.metadata
        )
        return next(
            upstream_orders, [name for name in schema.names if name.lower() == "seq"]
        )


class PurchaseFilter(_OrderedStage, Transformer):
    """Filters a raw log to purchase lines: ``transactid``, ``itemid`` and the order columns."""

    servicePrefix = _param(
        "servicePrefix", "id prefix of lines to drop", TypeConverters.toString
    )
    purchaseType = _param(
        "purchaseType", "transtype of lines to keep", TypeConverters.toString
    )
    _defaults = {
        "servicePrefix": transactions.SERVICE_PREFIX,
        "purchaseType": transactions.PURCHASE_TYPE,
    }

    def transformSchema(self, schema: StructType) -> StructType:
        output_cols = transitions.line_columns(*self._order_columns(schema))
        require_columns(schema, transactions.LOG_COLUMNS | output_cols, "the log")
        types = {field.name.lower(): field.dataType for field in schema}
        return StructType(
            [StructField(name, types[name.lower()]) for name in output_cols]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = self.transformSchema(dataset.schema).names
        prefix = self.getOrDefault(self.servicePrefix)
        purchase_type = self.getOrDefault(self.purchaseType)
        purchases = transactions.filter_purchases(
            dataset, prefix, purchase_type
        ).select(*output_cols)
        return purchases.withMetadata(
            "itemid", {_ORDER_METADATA_KEY: self._order_columns(dataset.schema)}
        )


class TransitionCounter(_OrderedStage, Transformer):
    """Counts transitions between purchase lines. Without order columns, uses input row order."""

    markEnding = _param(
        "markEnding", "close transactions with #END#", TypeConverters.toBoolean
    )
    _defaults = {"markEnding": False}

    def transformSchema(self, schema: StructType) -> StructType:
        required_cols = transitions.line_columns(*self._order_columns(schema))
        require_columns(schema, required_cols, "the purchase lines")
        return StructType.fromDDL(
            "antecedent string, consequent string, frequency bigint"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        order_cols = self._order_columns(dataset.schema)
        if not order_cols:
            dataset = transactions.with_row_sequence(
                dataset.select("transactid", "itemid")
            )
        mark_ending = self.getOrDefault(self.markEnding)
        return transitions.count_transitions(
            dataset, order=order_cols or ["seq"], mark_ending=mark_ending
        )


class TransitionNormaliser(_Stage, Transformer):
    """Normalises transition counts into next-item probabilities for each antecedent."""

    def transformSchema(self, schema: StructType) -> StructType:
        require_columns(schema, transitions.COUNT_COLUMNS, "the counts")
        return StructType.fromDDL(
            "antecedent string, consequent string, probability double"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = self.transformSchema(dataset.schema).names
        return transitions.with_probabilities(dataset).select(*output_cols)


class _TableWriter(MLWriter):
    """Saves a stage's DataFrame params as Parquet and its other params as standard metadata."""

    def __init__(self, stage: _Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        set_params = {
            p.name: stage.getOrDefault(p) for p in stage.params if stage.isSet(p)
        }
        json_params = {
            name: value
            for name, value in set_params.items()
            if not isinstance(value, DataFrame)
        }
        DefaultParamsWriter.saveMetadata(
            stage, path, self.sparkSession, paramMap=json_params
        )
        for name in set_params.keys() - json_params.keys():
            set_params[name].write.parquet(f"{path}/tables/{name}")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _Stage:
        spark = self.sparkSession
        entries = Storage(spark).entries(f"{path}/tables")
        return (
            super()
            .load(path)
            .setParams(**{e.name: spark.read.parquet(e.path) for e in entries})
        )


class _StageWithTables(_Stage):
    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class ActionValueModel(_StageWithTables, Model):
    """A fitted model that joins each request to all scored actions for its state."""

    actionValues = _param("actionValues", "DataFrame of premise, conclusion and value")
    stateCol = _param(
        "stateCol", "column with a request's current item", TypeConverters.toString
    )
    _defaults = {"stateCol": "state"}

    @property
    def values(self) -> DataFrame:
        return self.getOrDefault(self.actionValues)

    def transformSchema(self, schema: StructType) -> StructType:
        require_columns(
            schema, {self.getOrDefault(self.stateCol): StringType}, "the requests"
        )
        new_fields = [
            StructField("conclusion", StringType()),
            StructField("value", DoubleType()),
        ]
        return StructType([*schema.fields, *new_fields])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        return lookup_actions(dataset, self.values, self.getOrDefault(self.stateCol))


class ActionValueEstimator(_StageWithTables, Estimator):
    """Fits an `ActionValueModel` on transition probabilities. Later fits don't affect the model."""

    discount = _param("discount", "weight of each further move", TypeConverters.toFloat)
    depth = _param("depth", "longest path in moves", TypeConverters.toInt)
    defaultReward = _param(
        "defaultReward", "reward of unlisted items", TypeConverters.toFloat
    )
    rewards = _param("rewards", "DataFrame of state and reward, or a dict")
    _defaults = {
        "discount": values.DEFAULT_SETTINGS.discount,
        "depth": values.DEFAULT_SETTINGS.depth,
        "defaultReward": values.DEFAULT_SETTINGS.default_reward,
        "rewards": None,
    }

    def setRewards(self, rewards: Rewards) -> Self:
        return self.setParams(rewards=rewards)

    def transformSchema(self, schema: StructType) -> StructType:
        require_columns(
            schema, values.PROBABILITY_COLUMNS, "the transition probabilities"
        )
        return StructType.fromDDL("premise string, conclusion string, value double")

    def _fit(self, dataset: DataFrame) -> ActionValueModel:
        self.transformSchema(dataset.schema)
        settings = values.FitSettings(
            discount=self.getOrDefault(self.discount),
            depth=self.getOrDefault(self.depth),
            default_reward=self.getOrDefault(self.defaultReward),
        )
        fitted_values = values.action_values(
            dataset, self.getOrDefault(self.rewards), settings
        )
        return ActionValueModel(actionValues=materialise(fitted_values))


def build_training_pipeline(
    markEnding: bool = False,
    orderCols: list[str] | None = None,
    **estimator_params: Any,
) -> Pipeline:
    """Build a pipeline that filters, counts and normalises a raw log to fit an `ActionValueModel`."""
    return Pipeline(
        stages=[
            (
                PurchaseFilter()
                if orderCols is None
                else PurchaseFilter(orderCols=orderCols)
            ),
            TransitionCounter(markEnding=markEnding),
            TransitionNormaliser(),
            ActionValueEstimator(**estimator_params),
        ]
    )


def get_fitted_values(pipeline_model: PipelineModel) -> DataFrame:
    """Return the action values from the last stage of a fitted pipeline."""
    if not pipeline_model.stages or not isinstance(
        pipeline_model.stages[-1], ActionValueModel
    ):
        raise InputError("The pipeline's last stage is not an ActionValueModel")
    return pipeline_model.stages[-1].values


def export_fitted_model(pipeline_model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline's action values as CSV and return the output folder."""
    return export_model(get_fitted_values(pipeline_model), path)
