"""Incrementally maintained transition counts, with support for arbitrarily late-arriving lines.

New lines only affect a transaction's transitions within or adjacent to their own span. Each load
retracts the transitions of the stored lines in that range and recounts them with the new lines
included, so a transaction that never closes does not need a full recount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from offerpath.operators.joins import lookup
from offerpath.operators.transactions import filter_purchases
from offerpath.operators.transitions import PAIR, build_transitions
from offerpath.sources.tables import KeyedTable, SlicedTable
from offerpath.workspace import materialise, scratch_scope

# Lines and spans are bucketed by transaction ID hash; a load reads only the buckets it affects.
_NUM_BUCKETS = 16

_ORDER_COLUMNS = ("seq", "itemid")
_COUNTS_SCHEMA = "antecedent string, consequent string, delta bigint, frequency bigint"


def _spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each transaction."""
    sort_key = struct(*_ORDER_COLUMNS)
    return lines.groupBy("transactid").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )


def _filter_span_with_neighbours(lines: DataFrame) -> DataFrame:
    """Per transaction, keep lines ``new_first`` to ``new_last`` and the nearest on each side."""
    sort_key = struct(*_ORDER_COLUMNS)
    is_before = sort_key < col("new_first")
    is_after = sort_key > col("new_last")
    nearest = array(F.max(when(is_before, sort_key)), F.min(when(is_after, sort_key)))
    neighbours = (
        lines.groupBy("transactid")
        .agg(array_compact(nearest).alias("nearest"))
        .select("transactid", inline("nearest"))
    )
    return (
        lines.where(~is_before & ~is_after)
        .select("transactid", *_ORDER_COLUMNS)
        .unionByName(neighbours)
    )


def _compute_count_deltas(
    new_lines: DataFrame, context_lines: DataFrame | None
) -> DataFrame:
    """Compute each pair's frequency ``delta`` caused by the new lines, omitting zero deltas."""
    signed_lines = new_lines.withColumn("sign", lit(1))
    if context_lines is not None:
        both_signs = explode(array(lit(-1), lit(1)))
        signed_lines = signed_lines.unionByName(
            context_lines.withColumn("sign", both_signs)
        )
    deltas = (
        build_transitions(signed_lines, by=["sign"])
        .groupBy(*PAIR)
        .agg(F.sum("sign").alias("delta"))
    )
    return deltas.where(col("delta") != 0)


class CountStore:
    """Stores transition counts that, after each load, match a full recount of all loaded lines.

    A load first writes its lines and their spans, then commits by upserting the counts. If it is
    interrupted in between, readers still see the previous counts, and reapplying the load
    completes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        bucket = pmod(xxhash64("transactid"), lit(_NUM_BUCKETS))
        self._lines = SlicedTable(spark, f"{folder}/lines", bucket)
        self._spans = SlicedTable(spark, f"{folder}/spans", bucket)
        self._counts = KeyedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA, PAIR)

    def read(self) -> DataFrame:
        """Return the current ``frequency`` of every pair with at least one transition."""
        return self._counts.read().drop("delta")

    def changes(self, load_id: str) -> DataFrame:
        """Return the pairs changed by a load, with their ``delta`` and resulting ``frequency``."""
        return self._counts.changes(load_id)

    def apply(self, log: DataFrame, load_id: str) -> None:
        """Merge a load of raw log lines. Reapplying a committed load is a no-op."""
        committed_loads = self._counts.loads()
        if load_id in committed_loads:
            return
        self._lines.append(
            filter_purchases(log).select("transactid", *_ORDER_COLUMNS), load_id
        )
        new_lines = self._lines.read_loads(load_id)
        self._spans.append(_spans(new_lines).withColumn("load", lit(load_id)), load_id)
        with scratch_scope(self._spark):
            context_lines = (
                self._surroundings(load_id, committed_loads)
                if committed_loads
                else None
            )
            deltas = materialise(_compute_count_deltas(new_lines, context_lines))
            current_counts = self._counts.read(only=deltas).drop("delta")
            frequency = coalesce("frequency", lit(0)) + col("delta")
            updated_counts = lookup(deltas, current_counts, PAIR).withColumn(
                "frequency", frequency
            )
            self._counts.upsert(
                updated_counts, load_id, delete_where=col("frequency") == 0
            )
        self._spans.compact()

    def _surroundings(self, load_id: str, committed_loads: set[str]) -> DataFrame:
        """Return the previously counted lines whose transitions the load may affect.

        For in-order appends, the stored spans already contain the adjacent line. Full lines are
        read only from earlier loads whose spans overlap late-arriving lines.
        """
        new_spans = (
            self._spans.read_loads(load_id)
            .drop("load")
            .toDF("transactid", "new_first", "new_last")
        )
        stored_spans = self._spans.read_slices(self._spans.slices_of(new_spans))
        committed_spans = stored_spans.where(
            ~col("load").isin(self._spans.loads() - committed_loads)
        )
        matched_spans = materialise(
            lookup(committed_spans, new_spans, ["transactid"], "inner")
        )
        candidate_lines = matched_spans.select(
            *new_spans.columns, inline(array("first", "last"))
        )

        overlapping_spans = matched_spans.where("first < new_last AND last > new_first")
        if overlapping_loads := [
            row.load for row in overlapping_spans.select("load").distinct().collect()
        ]:
            late_spans = overlapping_spans.select(*new_spans.columns).distinct()
            lines = self._lines.read_slices(
                self._lines.slices_of(late_spans), overlapping_loads
            )
            matched_lines = lookup(lines, late_spans, ["transactid"], "inner")
            candidate_lines = candidate_lines.unionByName(matched_lines)
        return materialise(_filter_span_with_neighbours(candidate_lines))
