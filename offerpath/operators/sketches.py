"""Approximate log statistics computed from mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unhex,
    xxhash64,
)

from offerpath.checks import InputError
from offerpath.functions.clock import week_start

# A sketch retains 2^13 hashes: exact up to that many transactions, about 1% error beyond that.
_REACH_LG_NOM_ENTRIES = 13

# The error of a frequent-items sketch tracking n items is at most this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are first merged into this many groups, so no single task merges all of them.
_MERGE_GROUPS = 64


def build_weekly_reach_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a theta sketch of transactions per item and delivery week."""
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    transaction_sketch = theta_sketch_agg(xxhash64("transactid"), _REACH_LG_NOM_ENTRIES)
    return (
        lines.where(col("transactid").isNotNull())
        .groupBy("itemid", week_start(col("delivered_on")).alias("week_start"))
        .agg(count("*").alias("n_lines"), transaction_sketch.alias("transactions"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge `build_weekly_reach_sketches` output across weeks, counting each transaction once."""
    merged = theta_union_agg("transactions", _REACH_LG_NOM_ENTRIES)
    return sketches.groupBy("itemid").agg(
        F.sum("n_lines").alias("n_lines"),
        theta_sketch_estimate(merged).alias("n_transactions"),
    )


def find_frequent_pairs(
    transitions: DataFrame, min_share: float = 5e-4, max_error: float = 1e-4
) -> DataFrame:
    """Find pairs with at least ``min_share`` of all transitions, without shuffling by pair.

    ``frequency`` never underestimates, and overestimates by at most ``max_error * total_moves``.
    """
    if not 0 < max_error < min_share:
        raise InputError("max_error must lie between 0 and min_share")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = min(max_items_tracked, math.ceil(1 / (min_share - max_error)))
    # The sketch counts strings, so serialise each pair as its two hex-encoded IDs.
    pair = concat_ws(">", F.hex("antecedent"), F.hex("consequent"))
    merged = (
        transitions.select(
            pair.alias("pair"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
            count("*").alias("moves"),
        )
        # Group by a constant because approx_top_k_combine fails on an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("moves").alias("total_moves"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    hex_ids = split("item", ">")
    return (
        merged.select(estimates, "total_moves")
        .where(col("count") / col("total_moves") >= min_share)
        .select(
            unhex(hex_ids[0]).cast("string").alias("antecedent"),
            unhex(hex_ids[1]).cast("string").alias("consequent"),
            col("count").alias("frequency"),
            "total_moves",
        )
    )


def estimate_length_percentiles(
    lines: DataFrame,
    by: str = "channel",
    percentiles: Sequence[int] = (50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of lines per transaction, with rank error at most 1 / ``accuracy``."""
    lengths = lines.groupBy(by, "transactid").agg(count("*").alias("length"))
    estimates = percentile_approx(
        "length", [percent / 100 for percent in percentiles], accuracy
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "found")
    return (
        lengths.groupBy(by)
        .agg(count("*").alias("n_transactions"), estimates.alias("found"))
        .select(
            by, "n_transactions", explode(percentile_map).alias("percentile", "n_lines")
        )
        .select(by, "percentile", "n_transactions", "n_lines")
    )
