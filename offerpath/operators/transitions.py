"""Compute transition counts and probabilities from purchase lines.

A *transition* is a pair of consecutive lines with different items in one transaction:
``antecedent`` is the earlier item and ``consequent`` the later. Lines are sorted by the ``order``
columns, then by item. The ``by`` columns define independent logs, all processed in one pass.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log2,
    months_between,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from offerpath.checks import require_columns
from offerpath.operators.joins import lookup
from offerpath.operators.ordering import OrderedGroups, with_successor

# Sentinel item that follows the last line of a transaction.
END_MARKER = "#END#"

PAIR = ("antecedent", "consequent")
COUNT_COLUMNS = {
    "antecedent": StringType,
    "consequent": StringType,
    "frequency": NumericType,
}


def line_columns(*extra_cols: str) -> dict[str, type[DataType]]:
    """Return the columns required to pair lines, including the given sort and grouping columns."""
    return {
        "transactid": DataType,
        "itemid": StringType,
        **dict.fromkeys(extra_cols, DataType),
    }


def _select_non_null_items(lines: DataFrame, *extra_cols: str) -> DataFrame:
    required_cols = line_columns(*extra_cols)
    require_columns(lines.schema, required_cols, "the purchase lines")
    return lines.select(*required_cols).where(col("itemid").isNotNull())


def _group_by_transaction(lines: DataFrame, order: Sequence[str]) -> OrderedGroups:
    return OrderedGroups.of(
        _select_non_null_items(lines, *order), ["transactid"], [*order, "itemid"]
    )


def neighbour_pairs(lines: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Pair consecutive lines, including repeated items, with a 1-based ``pair_no``."""
    return (
        _group_by_transaction(lines, order)
        .with_previous("antecedent", "itemid")
        .with_position("line_no")
        .rows()
        .where(col("line_no") > 1)
        .select(
            "transactid",
            (col("line_no") - 1).alias("pair_no"),
            "antecedent",
            col("itemid").alias("consequent"),
        )
    )


def build_transitions(
    lines: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = ("seq",),
    mark_ending: bool = False,
) -> DataFrame:
    """Return one row per transition. ``mark_ending`` ends each transaction with `END_MARKER`."""
    keys = [*by, "transactid"]
    lines = _select_non_null_items(lines, *by, *order)
    paired = with_successor(lines, keys, [*order, "itemid"], "itemid", "consequent")
    if mark_ending:
        paired = paired.withColumn(
            "consequent", coalesce("consequent", lit(END_MARKER))
        )
    return paired.where(col("itemid") != col("consequent")).select(
        *keys, col("itemid").alias("antecedent"), "consequent"
    )


def build_numbered_transitions(
    lines: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return one row per transition, with a 1-based ``move_no`` within its transaction."""
    return (
        _group_by_transaction(lines, order)
        .with_previous("antecedent", "itemid")
        .where(col("antecedent") != col("itemid"))
        .with_position("move_no")
        .rows()
        .select(
            "transactid", "move_no", "antecedent", col("itemid").alias("consequent")
        )
    )


def count_transitions(
    lines: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = ("seq",),
    mark_ending: bool = False,
) -> DataFrame:
    """Compute each directed pair's ``frequency``, counting transitions rather than transactions."""
    transitions = build_transitions(lines, by=by, order=order, mark_ending=mark_ending)
    return transitions.groupBy(*by, *PAIR).agg(count("*").alias("frequency"))


def count_triples(lines: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Compute the ``frequency`` of each item trigram, after collapsing consecutive duplicates."""
    return (
        _group_by_transaction(lines, order)
        .with_previous("antecedent", "itemid")
        .where(col("antecedent") != col("itemid"))
        .with_previous("earlier", "antecedent")
        .rows()
        .where(col("earlier").isNotNull())
        .groupBy("earlier", "antecedent", col("itemid").alias("consequent"))
        .agg(count("*").alias("frequency"))
    )


def sum_counts(counts: DataFrame, *, keep_voided: bool = False) -> DataFrame:
    """Sum stored counts per pair. Voided rows (frequency 0) are dropped unless ``keep_voided``."""
    require_columns(counts.schema, COUNT_COLUMNS, "the counts")
    frequency = col("frequency")
    is_valid = frequency >= 0 if keep_voided else frequency > 0
    return (
        counts.where(is_valid & col("consequent").isNotNull())
        .groupBy(*PAIR)
        .agg(F.sum(frequency).alias("frequency"))
    )


def drop_end_transitions(counts: DataFrame) -> DataFrame:
    """Filter out transitions to the end marker."""
    return counts.where(col("consequent") != END_MARKER)


def blend_with_history(
    current: DataFrame,
    monthly: DataFrame,
    current_month: date,
    monthly_decay: float = 0.5,
) -> DataFrame:
    """Compute each pair's ``weight``: current frequency plus monthly frequencies decayed by age."""
    age_months = months_between(
        lit(current_month.replace(day=1)), trunc("month_start", "month")
    )
    decayed = monthly.withColumn(
        "frequency", col("frequency") * F.pow(monthly_decay, age_months)
    )
    combined = current.select(*COUNT_COLUMNS).unionByName(
        decayed.select(*COUNT_COLUMNS)
    )
    return sum_counts(combined).withColumnRenamed("frequency", "weight")


def with_probabilities(
    counts: DataFrame,
    *,
    by: Sequence[str] = (),
    weight: str = "frequency",
    few_groups: bool = False,
) -> DataFrame:
    """Add ``probability``: each pair's share of its antecedent's total, or null if the total is 0.

    With ``few_groups``, an item's rows are co-partitioned across groups to reduce shuffle size.
    """
    keys = [*by, "antecedent"]
    totals = counts.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    counts_with_totals = lookup(
        counts, totals, keys, unshuffled=by if few_groups else ()
    )
    return counts_with_totals.withColumn(
        "probability", try_divide(weight, "_total")
    ).drop("_total")


def compute_outgoing_totals(counts: DataFrame) -> DataFrame:
    """Compute the total frequency, successor count and entropy in bits for each antecedent."""
    probability = col("probability")
    entropy_term = when(probability > 0, probability * log2(1 / probability))
    return (
        with_probabilities(counts)
        .groupBy("antecedent")
        .agg(
            F.sum("frequency").alias("antecedent_frequency"),
            count_if(col("frequency") > 0).alias("n_successors"),
            F.sum(entropy_term).alias("entropy_bits"),
        )
    )


def nest_successors(probabilities: DataFrame) -> DataFrame:
    """Return one row per state with an array of its successor states in ascending order.

    This is an export format. Each array has one entry per distinct successor, so it scales with
    the catalogue rather than the log. Model fitting always uses the flat table instead.
    """
    successor = struct(col("consequent").alias("state"), "probability")
    return probabilities.groupBy(col("antecedent").alias("state")).agg(
        count("*").cast("int").alias("n_successors"),
        sort_array(collect_list(successor)).alias("probabilities"),
    )
