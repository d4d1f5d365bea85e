"""Test that overlapping periods reuse shuffled data."""

from datetime import date, timedelta

from offerpath.operators.periods import count_rolling_moves
from offerpath.operators.transitions import with_probabilities
from offerpath.operators.values import FitSettings, action_values
from tests.support import COUNTS_SCHEMA, ShuffleBytesCounter, assert_rows, create_df


def test_shuffle_size_does_not_scale_with_window_length(spark):
    log = spark.range(20_000).selectExpr(
        "string(id DIV 10) AS transactid",
        "string(pmod(hash(id), 5000)) AS itemid",
        "id AS seq",
        "date_add(DATE '2025-01-06', int(id DIV 1000)) AS delivered_on",
    )

    def measure_shuffle_bytes(weeks):
        shuffle_counter = ShuffleBytesCounter(spark)
        count_rolling_moves(log, weeks).write.format("noop").mode("append").save()
        return shuffle_counter.shuffled_bytes()

    assert measure_shuffle_bytes(8) < 1.2 * measure_shuffle_bytes(1)


def test_few_groups_option_does_not_change_per_period_models(spark):
    periods = [None, *(date(2025, 1, 6) + timedelta(weeks=week) for week in range(2))]
    rows = [
        (period, str(a), str(b), 1 + a * b + period_index)
        for period_index, period in enumerate(periods)
        for a in range(period_index, 5)
        for b in range(6)
        if (a + b + period_index) % 3
    ]
    counts = create_df(spark, f"period date, {COUNTS_SCHEMA}", rows)

    def fit(few_groups):
        probabilities = with_probabilities(counts, by=["period"], few_groups=few_groups)
        fit_settings = FitSettings(depth=3)
        return action_values(
            probabilities, settings=fit_settings, by=["period"], few_groups=few_groups
        )

    assert_rows(fit(True), fit(False))
