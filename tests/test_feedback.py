import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from offerpath.functions.clock import epoch_micros, hour_start, week_start
from offerpath.operators import feedback
from offerpath.operators.rewards import with_rewards_as_of
from tests.support import NAN, REWARDS_SCHEMA, assert_rows, create_df, settings


def timestamp_at_minute(minute):
    return datetime(2025, 3, 30) + timedelta(minutes=minute)


def test_wall_clock_functions_ignore_session_time_zone(spark):
    # Daylight saving time starts in Europe/Berlin on this date, skipping 02:00 to 03:00.
    dst_gap_ts = datetime(2025, 3, 30, 2, 30, 0, 1)
    time_col = col("time")
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = create_df(spark, "time timestamp_ntz", [(dst_gap_ts,)])
        actual = df.select(
            epoch_micros(time_col), hour_start(time_col), week_start(time_col)
        ).collect()
    micros = (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert_rows(actual, [(micros, datetime(2025, 3, 30, 2), date(2025, 3, 24))])


def test_offers_match_earliest_purchase_in_attribution_window(spark, any_blocks):
    rng = random.Random(7)

    def generate_events(count):
        txn_ids = rng.choices(["guest", "guest", "t", None], k=count)
        return [
            (txn_id, rng.choice("AB"), timestamp_at_minute(10 * rng.randrange(30)))
            for txn_id in txn_ids
        ]

    def get_seconds_to_purchase(txn_id, item, shown_at):
        purchase_times = [
            ts
            for t, i, ts in purchases
            if txn_id is not None and (t, i) == (txn_id, item)
        ]
        delays = [(ts - shown_at).total_seconds() for ts in purchase_times]
        return min(
            (seconds for seconds in delays if 0 <= seconds <= 1800), default=None
        )

    offers = generate_events(120)
    purchases = generate_events(50)
    log_rows = [*purchases, ("guest", "A", None)]
    result_df = feedback.with_seconds_to_purchase(
        create_df(
            spark, "transactid string, item string, shown_at timestamp_ntz", offers
        ),
        create_df(
            spark, "transactid string, itemid string, ts timestamp_ntz", log_rows
        ),
    )
    assert_rows(
        result_df, [(*offer, get_seconds_to_purchase(*offer)) for offer in offers]
    )


def test_as_of_join_returns_reward_effective_at_event_time(spark, any_blocks):
    changes = [
        (2, "A", 7.0, 10),
        (1, "A", 6.0, 10),
        (3, "A", NAN, 20),
        (4, "A", None, 30),
    ]
    expected = [
        ("A", timestamp_at_minute(9), 5.0, False),
        ("A", timestamp_at_minute(10), 7.0, False),
        ("A", timestamp_at_minute(25), 7.0, False),
        ("A", timestamp_at_minute(31), 1.0, True),
        ("unlisted", timestamp_at_minute(31), 1.0, True),
    ]
    schema = f"change_id bigint, {REWARDS_SCHEMA}, changed_at timestamp_ntz"
    result_df = with_rewards_as_of(
        create_df(
            spark, "item string, at timestamp_ntz", [row[:2] for row in expected]
        ),
        create_df(spark, REWARDS_SCHEMA, [("A", 5.0)]),
        create_df(
            spark,
            schema,
            [(*change[:3], timestamp_at_minute(change[3])) for change in changes],
        ),
        item="item",
        time="at",
    )
    assert_rows(result_df, expected)


def test_audit_does_not_flag_exactly_three_standard_deviations(spark):
    explored_count_by_slot = {1: 19, 2: 20, 3: 1, 4: 0}
    rows = [
        (request_id, slot, timestamp_at_minute(0), request_id < explored_count, None)
        for slot, explored_count in explored_count_by_slot.items()
        for request_id in range(100)
    ]
    schema = "request_id bigint, slot int, shown_at timestamp_ntz, explored boolean, tapped boolean"
    audit_df = feedback.audit_exploration(create_df(spark, schema, rows + rows[:50]))
    assert_rows(
        audit_df.select("slot", "off_target"),
        [(1, False), (2, True), (3, False), (4, True)],
    )
