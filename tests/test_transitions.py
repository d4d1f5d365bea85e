import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest

from offerpath.checks import InputError
from offerpath.operators import transactions, transitions
from offerpath.operators.periods import count_rolling_moves
from tests.support import (
    COUNTS_SCHEMA,
    LOG_SCHEMA,
    assert_rows,
    create_df,
    create_log_df,
)

TWO_BASKETS = {"first": "AABC", "second": "ABD"}


def test_filter_keeps_only_purchases_of_valid_items(spark):
    valid_rows = [("t", item, "-1", 1) for item in ("A", "A", "_7", "x__7", "", " __")]
    excluded_rows = [("t", "__deposit", "-1", 1), ("t", None, "-1", 1)]
    excluded_rows += [
        ("t", "A", transaction_type, 1)
        for transaction_type in ("1", "-01", "-1.0", " -1", "void", None)
    ]
    assert_rows(
        transactions.filter_purchases(
            create_df(spark, LOG_SCHEMA, valid_rows + excluded_rows)
        ),
        valid_rows,
    )


def test_filter_accepts_custom_prefix_and_purchase_type(spark):
    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [("t", "__A", "buy", 1), ("t", "fee:1", "buy", 2), ("t", "B", "-1", 3)],
    )
    assert_rows(
        transactions.filter_purchases(log_df, "fee:", "buy"), [("t", "__A", "buy", 1)]
    )


def test_filter_reports_all_schema_errors(spark):
    with pytest.raises(InputError, match="itemid is missing; column transtype is int"):
        transactions.filter_purchases(
            create_df(spark, "transactid string, transtype int", [])
        )


def test_counts_skip_consecutive_duplicate_items(spark):
    counts_df = transitions.count_transitions(create_log_df(spark, TWO_BASKETS))
    assert_rows(counts_df, [("A", "B", 2), ("B", "C", 1), ("B", "D", 1)])


def test_end_marker_terminates_every_transaction(spark):
    log_df = create_log_df(spark, TWO_BASKETS | {"single": "E", None: ["F", "#END#"]})
    end_transitions = [(item, "#END#", 1) for item in "CDEF"]
    counts_df = transitions.count_transitions(log_df, mark_ending=True)
    assert_rows(
        counts_df, [("A", "B", 2), ("B", "C", 1), ("B", "D", 1), *end_transitions]
    )


def test_transitions_span_filtered_out_rows(spark):
    purchases_df = transactions.filter_purchases(
        create_log_df(spark, {"t": ["A", "__bag", "B", None, "A", "B"]})
    )
    assert_rows(
        transitions.count_transitions(purchases_df), [("A", "B", 2), ("B", "A", 1)]
    )


def test_pairs_transitions_and_triples_match_python_reference(spark, any_blocks):
    rng = random.Random(3)
    items = ["", " ", "10", "9", "a", "A", "é", "ｚ", "🧺"]
    transaction_ids = ["guest"] * 6 + [None, None, "", *"uvwxyz"]
    rows = [
        (rng.choice(transaction_ids), rng.choice(items), "-1", rng.randrange(-5, 30))
        for _ in range(300)
    ]
    rows += [("guest", "a", "-1", 7)] * 40
    baskets = defaultdict(list)
    for transaction_id, item, _, _ in sorted(rows, key=lambda row: (row[3], row[1])):
        baskets[transaction_id].append(item)
    collapsed_baskets = [
        [item for item, _ in groupby(basket)] for basket in baskets.values()
    ]
    transition_counts = Counter(
        pair for basket in collapsed_baskets for pair in pairwise([*basket, "#END#"])
    )
    triple_counts = Counter(
        triple
        for basket in collapsed_baskets
        for triple in zip(basket, basket[1:], basket[2:])
    )
    expected_pairs = [
        (transaction_id, position, *pair)
        for transaction_id, basket in baskets.items()
        for position, pair in enumerate(pairwise(basket), start=1)
    ]

    log_df = create_df(spark, LOG_SCHEMA, rows)
    assert_rows(transitions.neighbour_pairs(log_df), expected_pairs)
    assert_rows(
        transitions.count_transitions(log_df, mark_ending=True),
        [(*pair, n) for pair, n in transition_counts.items()],
    )
    assert_rows(
        transitions.count_triples(log_df),
        [(*triple, n) for triple, n in triple_counts.items()],
    )


def test_rolling_counts_match_per_window_counts(spark, any_blocks):
    rng = random.Random(11)
    mondays = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(-2, 7)]
    days = [monday + timedelta(days=day) for monday in mondays[2:] for day in (0, 6)]
    rows = []
    for _ in range(70):
        transaction_id, day = rng.choice(["guest", "guest", None, "t"]), rng.choice(
            days
        )
        start_seq = rng.randrange(150)
        rows += [
            (transaction_id, rng.choice("ABCD"), "-1", start_seq + n // 2, day)
            for n in range(5)
        ]

    expected = Counter()
    for monday in mondays:
        baskets = defaultdict(list)
        for transaction_id, item, _, _, day in sorted(
            rows, key=lambda row: (row[3], row[1])
        ):
            if monday <= day < monday + timedelta(weeks=3):
                baskets[transaction_id].append(item)
        for basket in baskets.values():
            expected.update((monday, a, b) for a, b in pairwise(basket) if a != b)

    counts_df = count_rolling_moves(
        create_df(spark, f"{LOG_SCHEMA}, delivered_on date", rows), weeks=3
    )
    assert_rows(counts_df, [(*key, frequency) for key, frequency in expected.items()])


def test_probabilities_are_normalised_by_antecedent_total(spark):
    expected = [
        ("A", "B", 50, 0.5),
        ("A", "C", 35, 0.35),
        ("A", "D", 15, 0.15),
        ("B", "D", 9999, 0.9999),
        ("B", "E", 1, 0.0001),
        ("voided", "A", 0, None),
    ]
    counts_df = create_df(spark, COUNTS_SCHEMA, [row[:3] for row in expected])
    assert (
        sorted(map(tuple, transitions.with_probabilities(counts_df).collect()))
        == expected
    )


def test_totals_and_entropy(spark):
    rows = [("A", "B", 1), ("A", "B", 1), ("A", "C", 2), ("A", "D", 0), ("A", None, 9)]
    rows += [("B", "A", 5), ("B", "C", -3), ("C", "A", 0)]
    counts_df = transitions.sum_counts(
        create_df(spark, COUNTS_SCHEMA, rows), keep_voided=True
    )
    expected = [("A", 4, 2, 1.0), ("B", 5, 1, 0.0), ("C", 0, 0, None)]
    assert_rows(transitions.compute_outgoing_totals(counts_df), expected)


def test_new_visit_starts_only_when_gap_exceeds_timeout(spark, any_blocks):
    first_visit_start = datetime(2025, 3, 30, 1, 0)
    first_visit_times = [
        first_visit_start + timedelta(minutes=30 * step) for step in range(8)
    ]
    second_visit_start = first_visit_times[-1] + timedelta(minutes=30, microseconds=1)
    timestamps = [*first_visit_times, second_visit_start, second_visit_start, None]
    rows = [
        (None, item, "-1", seq, timestamps[seq])
        for seq, item in enumerate("ABBABABCDEF")
    ]

    visit_log_df = transactions.visits_as_log(
        transactions.split_into_visits(
            create_df(spark, f"{LOG_SCHEMA}, ts timestamp_ntz", rows)
        )
    )
    assert_rows(
        transactions.summarise_visits(visit_log_df),
        [
            (None, 1, first_visit_start, first_visit_times[-1], 8, 6, "A", "C"),
            (None, 2, second_visit_start, second_visit_start, 2, 1, "D", "E"),
        ],
    )
    expected_counts = [("A", "B", 3), ("B", "A", 2), ("B", "C", 1), ("D", "E", 1)]
    assert_rows(
        transitions.count_transitions(transactions.filter_purchases(visit_log_df)),
        expected_counts,
    )


def test_sampling_is_stable_as_log_grows(spark):
    def sample_ids(ids, seed=0):
        log_df = create_log_df(spark, dict.fromkeys(ids, "AB"))
        sample_df = transactions.sample_transactions(log_df, 0.5, seed)
        return {row.transactid for row in sample_df.collect()}

    initial_ids = [None, "", *map(str, range(50))]
    new_ids = list(map(str, range(50, 100)))
    assert (
        sample_ids(new_ids + initial_ids) & set(initial_ids)
        == sample_ids(initial_ids)
        != sample_ids(initial_ids, seed=1)
    )
