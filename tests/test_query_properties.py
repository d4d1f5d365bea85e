"""Test the invariants of randomized, approximate and learned queries, which have no fixed result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from offerpath.plans.serving import recommend
from offerpath.queries import sql_parts as sql
from offerpath.queries.index import all_queries, sql_for
from offerpath.sources.catalog import load_table
from tests.guarantees import assert_binomial, assert_frequent_pairs
from tests.support import assert_rows, database, running_queries

LIVE_STATES_SQL = "SELECT DISTINCT premise FROM model_actions WHERE isfinite(value)"


@pytest.fixture(scope="module")
def rows_of(spark, shop):
    names = [name for name, query in all_queries().items() if not sql_for(query)]
    with running_queries(spark, shop, names) as futures:
        yield lambda name: futures[name].result()


def test_catalogue_assigns_contiguous_indices_to_live_states(rows_of, shop):
    catalogue = rows_of("state_catalogue")
    assert_rows(
        [row[:1] for row in catalogue], database(shop).sql(LIVE_STATES_SQL).fetchall()
    )
    assert sorted(row.idx for row in catalogue) == list(range(len(catalogue)))


def test_random_unused_state_samples_live_states_not_in_basket(rows_of, shop):
    pool = {state for (state,) in database(shop).sql(LIVE_STATES_SQL).fetchall()}
    requests = (
        database(shop)
        .sql("SELECT request_id, used_states FROM slate_requests")
        .fetchall()
    )
    used_states = {
        request_id: pool.intersection(basket or []) for request_id, basket in requests
    }
    rows = rows_of("random_unused_state")
    assert_rows(
        [row[:2] for row in rows],
        [(request_id, len(used_states[request_id])) for request_id in used_states],
    )
    sampled = [row for row in rows if row.drawn is not None]
    assert all(
        row.drawn in pool and row.drawn not in used_states[row.request_id]
        for row in sampled
    )
    expected_misses = sum(
        (len(basket) / len(pool)) ** 10 for basket in used_states.values()
    )
    assert (
        abs(len(rows) - len(sampled) - expected_misses)
        <= 5 * math.sqrt(expected_misses) + 1
    )


def assert_epsilon_greedy(slots, shop, ranked_sql, pool_sql):
    greedy = database(shop).sql(
        f"""WITH {sql.REQUESTS}, {ranked_sql} SELECT request_id, rank, conclusion
        FROM requests JOIN ranked ON premise = state AND rank <= amount"""
    )
    assert_rows([slot[:3] for slot in slots], greedy.fetchall())
    pool = sorted(state for (state,) in database(shop).sql(pool_sql).fetchall())
    slates = defaultdict(set)
    for slot in slots:
        slates[slot.request_id].add(slot.greedy_item)
    explored = [slot for slot in slots if slot.explored]
    assert all(slot.item == slot.greedy_item for slot in slots if not slot.explored)
    assert all(slot.item not in slates[slot.request_id] for slot in explored)
    assert {slot.item for slot in explored} <= set(pool)
    assert_binomial(len(explored), len(slots), 0.1)
    assert_binomial(
        sum(slot.item < pool[len(pool) // 2] for slot in explored), len(explored), 0.5
    )


def test_exploration_samples_from_assortment(rows_of, shop):
    slots = rows_of("explore_from_assortment")
    assert_epsilon_greedy(
        slots, shop, sql.ranked_cte(), "SELECT itemid FROM assortment WHERE on_offer"
    )


def test_serving_from_model_files_explores_accepted_premises(rows_of, shop):
    slots = rows_of("serve_from_model_files")
    premises_sql = f"WITH {sql.RELEASE} SELECT DISTINCT premise FROM released"
    assert_epsilon_greedy(
        slots, shop, f"{sql.RELEASE}, {sql.ranked_cte('released')}", premises_sql
    )


def test_served_propensities_match_epsilon_greedy_probabilities(rows_of, shop):
    slots = rows_of("serve_with_propensities")
    assert_epsilon_greedy(slots, shop, sql.ranked_cte(), LIVE_STATES_SQL)
    pool = {state for (state,) in database(shop).sql(LIVE_STATES_SQL).fetchall()}
    greedy = {(slot.request_id, slot.greedy_item) for slot in slots}
    excluded_counts = Counter(request_id for request_id, item in greedy if item in pool)
    for slot in slots:
        rejection_prob = excluded_counts[slot.request_id] / len(pool)
        item_prob = 0.1 * sum(
            rejection_prob**attempt / len(pool) for attempt in range(10)
        )
        expected = item_prob if slot.explored else 0.9 + 0.1 * rejection_prob**10
        assert slot.propensity == pytest.approx(expected)


def test_streaming_slates_match_batch_slates(spark, rows_of, shop):
    slots = rows_of("stream_slates")
    assert_epsilon_greedy(slots, shop, sql.ranked_cte(), LIVE_STATES_SQL)
    requests = load_table(spark, shop, "slate_requests")
    assert_rows(slots, recommend(requests, load_table(spark, shop, "model_actions")))


def test_online_learning_counts_each_feedback_event_once(rows_of, shop):
    updated_actions = [row for row in rows_of("learn_policy_online") if row.n_shown]
    feedback_counts = database(shop).sql(
        """SELECT state, item, count(*), count(*) FILTER (tapped)
        FROM (SELECT DISTINCT * FROM served_offers)
        WHERE tapped IS NOT NULL AND item <> state GROUP BY ALL"""
    )
    assert_rows(
        [(*row[:2], row.n_shown, row.n_taps) for row in updated_actions],
        feedback_counts.fetchall(),
    )


def test_sampling_keeps_all_rows_for_ten_percent_of_transactions(rows_of, shop):
    log = (
        database(shop)
        .sql("SELECT transactid, itemid, transtype, seq FROM translog")
        .fetchall()
    )
    sample = rows_of("sample_whole_transactions")
    sampled_ids = {row.transactid for row in sample}
    total = len({row[0] for row in log})
    assert_rows(sample, [row for row in log if row[0] in sampled_ids])
    assert abs(len(sampled_ids) - 0.1 * total) <= 5 * math.sqrt(total * 0.1 * 0.9)


def test_approx_item_reach_is_close_to_exact_count(rows_of, shop):
    exact = database(shop).sql(
        f"""WITH {sql.PURCHASES} SELECT itemid, count(*), count(DISTINCT transactid)
        FROM purchases WHERE transactid IS NOT NULL GROUP BY ALL"""
    )
    exact = sorted(exact.fetchall())
    estimates = sorted(rows_of("approx_item_reach"))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= 0.05 * expected[2]
        for actual, expected in zip(estimates, exact)
    )


def test_approx_heavy_transitions_finds_frequent_pairs(rows_of, shop):
    counts = (
        database(shop)
        .sql(f"WITH {sql.PURCHASES}, {sql.counts()} FROM counts")
        .fetchall()
    )
    estimates = rows_of("approx_heavy_transitions")
    assert_frequent_pairs(estimates, {row[:2]: row[2] for row in counts})


def test_approx_length_percentiles_are_within_rank_tolerance(rows_of, shop):
    grouped = database(shop).sql(
        f"""WITH {sql.PURCHASES} SELECT channel, list(n ORDER BY n)
        FROM (SELECT channel, count(*) AS n FROM purchases GROUP BY channel, transactid)
        GROUP BY ALL"""
    )
    lengths = dict(grouped.fetchall())
    estimates = rows_of("approx_transaction_lengths")
    expected = [
        (name, p, len(lengths[name])) for name in lengths for p in (50, 75, 90, 99)
    ]
    assert_rows([row[:3] for row in estimates], expected)
    for channel, percentile, total, length in estimates:
        min_rank = bisect_left(lengths[channel], length) + 1
        max_rank = bisect_right(lengths[channel], length)
        tolerance = 0.001 * total + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percentile * total / 100 <= max_rank + tolerance
        )
