"""Feedback metrics for served offers: taps, conversions and earned rewards.

An offer is one slot of one request. Resent offers are exact duplicate rows and are counted once.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, to_date, when

from offerpath.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    week_start,
)
from offerpath.functions.numbers import true_fraction
from offerpath.operators.joins import lookup
from offerpath.operators.ordering import OrderedGroups
from offerpath.operators.policy import ranked_actions
from offerpath.operators.rewards import with_rewards_as_of
from offerpath.workspace import materialise

CONVERSION_MINUTES = 30


def deduplicate_offers(served: DataFrame, *columns: str) -> DataFrame:
    """Select the offer key and the given columns, dropping duplicate rows."""
    return served.select("request_id", "slot", *columns).distinct()


def audit_exploration(
    served: DataFrame, rate: float = 0.1, deviations: int = 3
) -> DataFrame:
    """Return exploration counts and the explored and greedy tap rates per week and slot.

    ``off_target`` flags counts more than ``deviations`` standard deviations away from ``rate``.
    """
    explored = col("explored")
    # Square both sides and scale to integers so the comparison is exact at the threshold.
    target_rate = Fraction(rate).limit_denominator(10_000)
    numer = target_rate.numerator
    denom = target_rate.denominator
    n_offers = count("*").cast("decimal(19,0)")
    excess = denom * count_if(explored).cast("decimal(19,0)") - numer * n_offers
    off_target = excess * excess > deviations**2 * numer * (denom - numer) * n_offers
    return (
        deduplicate_offers(served, "shown_at", "explored", "tapped")
        .groupBy(week_start(col("shown_at")).alias("week_start"), "slot")
        .agg(
            count("*").alias("n_offers"),
            count_if(explored).alias("n_explored"),
            off_target.alias("off_target"),
            true_fraction(when(explored, col("tapped"))).alias("explored_tap_rate"),
            true_fraction(when(~explored, col("tapped"))).alias("greedy_tap_rate"),
        )
    )


def with_seconds_to_purchase(
    offers: DataFrame, lines: DataFrame, within_minutes: int = CONVERSION_MINUTES
) -> DataFrame:
    """Add the ``seconds`` from each offer to the next purchase of its item in its transaction.

    The value is null if no purchase follows within ``within_minutes``. Offers and purchases are
    unioned into one timeline per transaction and item and scanned in reverse time order, which
    avoids a many-to-many join on popular items.
    """
    purchases = lines.where(
        col("transactid").isNotNull() & col("ts").isNotNull()
    ).select(
        "transactid",
        col("itemid").alias("item"),
        epoch_micros(col("ts")).alias("_bought"),
    )
    join_keys = ["transactid", "item"]
    candidates = lookup(
        purchases, offers.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    timeline = materialise(
        offers.withColumn("_shown", epoch_micros(col("shown_at")))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_backwards", -coalesce("_bought", "_shown"))
    )
    # On equal timestamps the purchase (null `_shown`) sorts first and is attributed to the offer.
    matched = (
        OrderedGroups.of(timeline, join_keys, ["_backwards", "_shown"])
        .with_previous("_next_bought", "_bought")
        .rows()
        .where(col("_bought").isNull())
    )
    elapsed = col("_next_bought") - col("_shown")
    seconds = when(
        elapsed <= within_minutes * MICROS_PER_MINUTE, elapsed / MICROS_PER_SECOND
    )
    return matched.select(*offers.columns, seconds.alias("seconds"))


def conversion_rates(
    served: DataFrame, lines: DataFrame, within_minutes: int = CONVERSION_MINUTES
) -> DataFrame:
    """Return the conversion rate and mean time to purchase per slot and ``explored`` flag."""
    offers = deduplicate_offers(served, "explored", "transactid", "item", "shown_at")
    return (
        with_seconds_to_purchase(offers, lines, within_minutes)
        .groupBy("slot", "explored")
        .agg(
            count("*").alias("n_offers"),
            count("seconds").alias("n_converted"),
            (count("seconds") / count("*")).alias("conversion_rate"),
            avg("seconds").alias("mean_seconds"),
        )
    )


def daily_earnings(
    served: DataFrame, rewards: DataFrame, changes: DataFrame
) -> DataFrame:
    """Sum the rewards of tapped offers, as of ``shown_at``, per day and ``explored`` flag."""
    taps = materialise(
        deduplicate_offers(served.where("tapped"), "item", "explored", "shown_at")
    )
    return (
        with_rewards_as_of(taps, rewards, changes, item="item", time="shown_at")
        .groupBy(to_date("shown_at").alias("shown_on"), "explored")
        .agg(
            count("*").alias("n_taps"),
            count_if("defaulted").alias("n_defaulted"),
            F.sum("reward").alias("earned"),
        )
    )


def estimate_tap_rate(served: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate the per-slot tap rate of ``model``'s greedy policy from another model's log.

    Logged offers that match the model's choice are weighted by their inverse propensity
    (self-normalised importance sampling). ``effective_size`` is the effective sample size.
    """
    propensity = col("propensity")
    valid = served.where(
        col("tapped").isNotNull() & (propensity > 0) & (propensity <= 1)
    )
    offers = deduplicate_offers(valid, "state", "item", "propensity", "tapped")
    join_keys = [("state", "premise"), ("slot", "rank"), ("item", "conclusion")]
    weight = when(col("value").isNotNull(), 1 / propensity)
    return (
        lookup(offers, ranked_actions(model), join_keys)
        .groupBy("slot")
        .agg(
            count("*").alias("n_offers"),
            count(weight).alias("n_matches"),
            true_fraction(col("tapped")).alias("logged_rate"),
            (F.sum(weight * col("tapped").cast("int")) / F.sum(weight)).alias(
                "estimated_rate"
            ),
            (F.pow(F.sum(weight), 2) / F.sum(weight * weight)).alias("effective_size"),
        )
    )


def count_taps(served: DataFrame) -> DataFrame:
    """Count offers and taps per (state, item) pair, excluding self-offers and unknown outcomes."""
    labelled = served.where(col("tapped").isNotNull() & (col("item") != col("state")))
    return (
        deduplicate_offers(labelled, "state", "item", "tapped")
        .groupBy(col("state").alias("antecedent"), col("item").alias("consequent"))
        .agg(count("*").alias("n_shown"), count_if("tapped").alias("n_taps"))
    )


def smoothed_tap_rates(served: DataFrame, prior_offers: int = 10) -> DataFrame:
    """Smooth each pair's ``tap_rate`` with ``prior_offers`` pseudo-counts at the global rate."""
    counts = materialise(count_taps(served))
    global_rate = counts.agg(F.sum("n_taps") / F.sum("n_shown")).first()[0] or 0.0
    rate = (col("n_taps") + prior_offers * global_rate) / (
        col("n_shown") + prior_offers
    )
    return counts.withColumn("tap_rate", rate)
