"""Score documents for toxicity with a text CNN and flag them using per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from offerpath.llm.frames import DOCUMENT_KEY, join_columns, select_keyed_texts, store
from offerpath.llm.labels import drawn, resolve_labels
from offerpath.llm.tasks import Batches, map_batches, step_cache, make_arrow_udf
from offerpath.llm.text_cnn import CnnSettings, TextCnn, train_cnn

DEFAULT_THRESHOLD = 0.7

# Candidate thresholds are multiples of 0.01.
_THRESHOLD_STEPS = 100


@step_cache
def _deserialize_model(model: bytes) -> TextCnn:
    return TextCnn.from_bytes(model)


@dataclass(frozen=True)
class TrainingLimits:
    """Per-class limits on the number of labelled documents and text bytes used for training."""

    documents: int = 4000
    text_bytes: int = 16 * 2**20


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Sample full texts with their labels. Each broadcast has at most ``2 * limits.documents`` IDs."""
    resolved_df = resolve_labels(labels_df, "toxic")
    clean_df, toxic_df = (
        drawn(resolved_df.where(col("label") == label), limits.documents)
        for label in (0, 1)
    )
    sample_df = store(
        select_keyed_texts(docs_df).join(broadcast(clean_df.union(toxic_df)), "doc_id")
    )
    cumulative_window = Window.partitionBy("label").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    within_limit_df = (
        sample_df.groupBy("doc_id", "label")
        .agg(coalesce(F.sum(octet_length("text")), lit(0)).alias("size"))
        .where(col("size") <= limits.text_bytes)
        .withColumn("total", F.sum("size").over(cumulative_window))
        .where(col("total") <= limits.text_bytes)
    )
    return sample_df.join(broadcast(within_limit_df), "doc_id", "left_semi")


def _train(settings: CnnSettings, batches: Batches) -> Iterator[dict]:
    if all_batches := list(batches):
        sample = pa.concat_batches(all_batches)
        model = train_cnn(sample["text"], sample["label"].to_numpy(), settings)
        yield {"model": [model.to_bytes()]}


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: CnnSettings = CnnSettings(),
    limits: TrainingLimits = TrainingLimits(),
) -> TextCnn:
    """Train the classifier in a single task on a bounded sample of documents with a ``toxic`` label.

    Labels with a null ID or value are ignored, and conflicting labels resolve to 1. With no labels,
    the model scores every text 0.5.
    """
    sample_df = (
        sample_training_data(docs_df, labels_df, limits)
        .repartition(1)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    if model_rows := map_batches(
        sample_df, partial(_train, settings), "model binary"
    ).collect():
        return TextCnn.from_bytes(model_rows[0].model)
    return train_cnn(pa.array([], pa.string()), np.empty(0, int), settings)


def score_toxicity(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed only from the row's full ``text``.

    Null text is scored as an empty string. Duplicate rows and all other columns are preserved; an
    existing ``score`` column is overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model.to_bytes())

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_deserialize_model(broadcast_model.value).score(texts))

    return docs_df.withColumn("score", make_arrow_udf(score_batch, "double")("text"))


def calibrate_language_thresholds(
    scored_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return the ``threshold`` with the fewest misclassifications for each labelled ``lang``.

    Errors are counted from a score histogram of all labelled documents. Ties go to the threshold
    closest to `DEFAULT_THRESHOLD`, then to the higher one. Languages without labels from both
    classes are omitted. A null ``lang`` is treated as its own language.
    """
    histogram_df = (
        scored_df.select(
            "doc_id", "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
        )
        .join(resolve_labels(labels_df, "toxic"), "doc_id")
        .groupBy("lang", "bin", "label")
        .count()
    )
    is_misclassified = (col("bin") >= col("step")) != (col("label") == 1)
    errors_df = (
        histogram_df.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(is_misclassified.cast("long") * col("count")).alias("errors"),
            (F.min("label") < F.max("label")).alias("both_classes"),
        )
    )
    threshold = col("step") / _THRESHOLD_STEPS
    distance_from_default = F.abs(
        col("step") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    )
    best_threshold = min_by(
        threshold, struct("errors", distance_from_default, -threshold)
    )
    return (
        errors_df.where("both_classes")
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def flag_toxic(scored_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` and a ``rejected`` flag for scores that reach it.

    Languages that `calibrate_language_thresholds` cannot calibrate use the default threshold. The
    input is materialized to avoid scoring it twice, so drop any columns you don't need first.
    """
    scored_df = store(scored_df)
    thresholds_df = store(calibrate_language_thresholds(scored_df, labels_df))
    with_threshold_df = join_columns(scored_df, [col("lang")], thresholds_df).fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
    return with_threshold_df.withColumn("rejected", col("score") >= col("threshold"))
