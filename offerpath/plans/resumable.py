"""Resumable model fitting that checkpoints its progress."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from offerpath.checks import InputError, require_columns
from offerpath.operators import transitions, values
from offerpath.operators.iteration import Edges
from offerpath.sources.tables import Table
from offerpath.storage import Storage

logger = logging.getLogger(__name__)


def _compute_checksum(df: DataFrame | None) -> str | None:
    """Return a checksum of the DataFrame that is independent of row order."""
    if df is None:
        return None
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{checksum}"


class ResumableFit:
    """Fits action values from stored counts, checkpointing to ``folder`` so the fit can resume.

    The edges are written once, and each state's best value is checkpointed every ``save_every``
    iterations. The `model` table is written only when the fit is complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: values.FitSettings = values.DEFAULT_SETTINGS,
        save_every: int = 3,
    ):
        if settings.depth < 1 or save_every < 1:
            raise InputError("The depth and the saving interval must be at least 1")
        self.model = Table(spark, f"{folder}/model")
        self._edges = Table(spark, f"{folder}/edges")
        self._progress = Table(spark, f"{folder}/progress")
        self._note = f"{folder}/fit.json"
        self._storage = Storage(spark)
        self._settings = settings
        self._save_every = save_every

    def saved_depth(self) -> int:
        """Return the depth of the latest checkpoint, or 0 if there is none."""
        checkpoints = self._progress.versions.live()
        return int(checkpoints[-1].load.removeprefix("depth-")) if checkpoints else 0

    def run(
        self,
        counts: DataFrame,
        rewards: DataFrame | None = None,
        stop_at_depth: int | None = None,
    ) -> bool:
        """Start or resume the fit, up to ``stop_at_depth`` at most. Return True if complete."""
        require_columns(counts.schema, transitions.COUNT_COLUMNS, "the counts")
        counts = counts.select(*transitions.COUNT_COLUMNS)
        self._require_same_fit(counts, rewards)
        if self.model.exists():
            return True
        if not self._edges.exists():
            probabilities = transitions.with_probabilities(
                transitions.sum_counts(counts)
            )
            gains = values.with_expected_rewards(
                probabilities, rewards, self._settings.default_reward
            )
            self._edges.replace(gains.select(*transitions.PAIR, "gain"))

        edges = Edges(self._edges.read())
        if stop_at_depth is not None and stop_at_depth < self._settings.depth:
            self._look_ahead(edges, stop_at_depth)
            return False
        state_values = self._look_ahead(edges, self._settings.depth - 1)
        self.model.replace(
            values.edges_to_model(
                edges.with_states(state_values), self._settings.discount
            )
        )
        return True

    def _look_ahead(self, edges: Edges, target_depth: int) -> DataFrame | None:
        start_depth = self.saved_depth()
        logger.info("Fitting from depth %d to depth %d", start_depth, target_depth)
        state_values = self._progress.read() if start_depth else None
        for depth in range(start_depth + 1, target_depth + 1):
            state_values = values.sweep(
                edges, state_values, {"best": self._settings.discount}
            )
            if depth % self._save_every == 0 or depth == target_depth:
                self._progress.replace(state_values, f"depth-{depth}")
                state_values = self._progress.read()
        return state_values

    def _require_same_fit(self, counts: DataFrame, rewards: DataFrame | None) -> None:
        checksums = {
            "counts": _compute_checksum(counts),
            "rewards": _compute_checksum(rewards),
        }
        metadata = asdict(self._settings) | checksums
        if not self._storage.exists(self._note):
            self._storage.write_note(self._note, json.dumps(metadata))
        saved_metadata = json.loads(self._storage.read_note(self._note))
        if changed_keys := [
            key for key in metadata if metadata[key] != saved_metadata.get(key)
        ]:
            raise InputError(
                f"Cannot resume a fit that began with other {', '.join(changed_keys)}"
            )
