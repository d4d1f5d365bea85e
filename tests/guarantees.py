"""Assertion helpers for random, approximate or learned results."""

import math
from collections import defaultdict


def assert_binomial(count, trials, probability):
    """Assert that the count is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_frequent_pairs(actual_rows, exact_counts):
    """Assert that approximate pair counts meet their error bounds.

    All pairs with at least 0.05% support are reported, none below 0.04% are, and each count
    overestimates by at most 0.01% of the total.
    """
    total = sum(exact_counts.values())
    estimates = {row[:2]: row.frequency for row in actual_rows}
    assert estimates and len(estimates) == len(actual_rows)
    assert {row.total_moves for row in actual_rows} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count * 2000 >= total
    } <= estimates.keys()
    assert all(exact_counts[pair] * 2500 >= total for pair in estimates)
    assert all(
        0 <= count - exact_counts[pair] <= total / 10_000
        for pair, count in estimates.items()
    )


def check_ranked_lists(rows, length):
    """Validate (key, rank, item, score) rows as ranked lists and return the items for each key."""
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(rows):
        entries_by_key[key].append(entry)
    for key, entries in entries_by_key.items():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, length + 1))
        assert len(set(items) - {key}) == length
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        key: [entry[1] for entry in entries] for key, entries in entries_by_key.items()
    }
