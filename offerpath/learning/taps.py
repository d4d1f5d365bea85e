"""Logistic regression model for the probability that an offer is tapped.

Features come from the offer's slot, its exploration flag and the stored state-to-item transition
counts. The number of coefficients is independent of catalogue size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from offerpath.operators.joins import lookup
from offerpath.operators.transitions import (
    drop_end_transitions,
    sum_counts,
    with_probabilities,
)
from offerpath.sources.versions import VersionedFolder
from offerpath.workspace import materialise

# Slots from 2 up to this bound (exclusive) are one-hot encoded, alongside the log-slot feature.
_DISTINCT_SLOTS = 5

# Predictions are clipped to [_EPSILON, 1 - _EPSILON].
_EPSILON = 1e-6


def _feature_vector() -> Column:
    transition_prob = coalesce("move_share", lit(0.0))
    explored = col("explored").cast("double")
    features = [
        *(col("slot") == slot for slot in range(2, _DISTINCT_SLOTS)),
        log(greatest("slot", lit(1))),
        explored,
        col("move_share").isNotNull(),
        transition_prob,
        sqrt(transition_prob),
        log1p(coalesce("n_moves", lit(0))),
        log1p(coalesce("n_state_moves", lit(0))),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _with_features(offers: DataFrame, history: DataFrame) -> DataFrame:
    state_totals = history.groupBy("state").agg(F.sum("n_moves").alias("n_state_moves"))
    enriched_df = lookup(
        lookup(offers, history, ["state", "item"]), state_totals, ["state"]
    )
    return enriched_df.select(*offers.columns, _feature_vector().alias("features"))


@dataclass(frozen=True)
class TapModel:
    """Tap probability model for offers with ``slot``, ``explored``, ``state`` and ``item``."""

    regression: LogisticRegressionModel
    history: DataFrame

    @classmethod
    def fit(cls, offers: DataFrame, transition_counts: DataFrame) -> Self:
        """Fit the model on offers with a non-null ``tapped`` label."""
        history = materialise(
            with_probabilities(sum_counts(drop_end_transitions(transition_counts)))
            .select("antecedent", "consequent", "frequency", "probability")
            .toDF("state", "item", "n_moves", "move_share")
        )
        # Add one synthetic example per class so the fit is defined even if a class is missing.
        prior_df = offers.sparkSession.range(2, numPartitions=1).selectExpr(
            "1 AS slot", "false AS explored", "id = 1 AS tapped"
        )
        labelled_df = offers.where(col("tapped").isNotNull())
        train_df = _with_features(
            labelled_df.unionByName(prior_df, allowMissingColumns=True), history
        )
        train_df = train_df.select(
            "features", col("tapped").cast("double").alias("label")
        )
        estimator = LogisticRegression(maxIter=30, tol=1e-5, regParam=1e-3)
        return cls(estimator.fit(materialise(train_df)), history)

    def save(self, path: str) -> None:
        """Save the regression model and its transition counts, replacing any previous model."""

        def write(folder: str) -> None:
            self.regression.save(f"{folder}/regression")
            self.history.write.parquet(f"{folder}/history")

        VersionedFolder(self.history.sparkSession, path).commit(write, whole=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = VersionedFolder(spark, path).newest().folder
        regression = LogisticRegressionModel.load(f"{folder}/regression")
        return cls(regression, spark.read.parquet(f"{folder}/history"))

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add ``tap_probability``, strictly between 0 and 1."""
        probability = vector_to_array("probability")[1]
        clipped = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
        scored_df = self.regression.transform(_with_features(offers, self.history))
        return scored_df.select(*offers.columns, clipped.alias("tap_probability"))


def compute_log_losses(predictions: DataFrame, training_offers: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and a baseline on labelled offers.

    The baseline predicts the smoothed training tap rate for the same ``slot`` and ``explored``.
    """
    smoothed_rate = (count_if("tapped") + 1) / (count("tapped") + 2)
    baseline_df = training_offers.groupBy("slot", "explored").agg(
        smoothed_rate.alias("baseline")
    )

    def mean_log_loss(probability: Column) -> Column:
        return avg(-log(when(col("tapped"), probability).otherwise(1 - probability)))

    labelled_df = predictions.where(col("tapped").isNotNull())
    return lookup(labelled_df, baseline_df, ["slot", "explored"]).agg(
        count("*").alias("n_labelled"),
        mean_log_loss(col("tap_probability")).alias("model_log_loss"),
        mean_log_loss(coalesce("baseline", lit(0.5))).alias("baseline_log_loss"),
    )
