from collections import Counter

import pytest

from offerpath.operators.exploration import (
    Exploration,
    build_pool,
    draw_unused_states,
    with_propensities,
)
from offerpath.plans.serving import recommend
from tests.guarantees import assert_binomial
from tests.support import MODEL_SCHEMA, assert_rows, create_df

BASKETS_SCHEMA = "request_id bigint, used_states array<string>"


def make_pool(spark, states):
    return build_pool(create_df(spark, "state string", [(state,) for state in states]))


def make_requests(spark, num_requests, slate_size):
    return spark.range(num_requests).selectExpr(
        "id AS request_id", "'X' AS state", f"{slate_size} AS amount"
    )


def test_pool_indices_depend_only_on_distinct_states(spark):
    states = ["", " ", "007", "7", *map(str, range(100, 9000))]
    pool = make_pool(spark, states)
    indexed_rows = pool.states.collect()
    assert pool.size == len(states)
    assert sorted(row.idx for row in indexed_rows) == list(range(len(states)))
    assert_rows(
        make_pool(spark, [None, *reversed(states), *states[:9]]).states, indexed_rows
    )


def test_sampling_is_uniform_over_unused_states_and_can_exhaust_retries(spark):
    requests = [
        (request_id, [*"ABCDEF", "A", None, "stranger"]) for request_id in range(4000)
    ]
    requests += [(-1, list("ABCDEFGH")), (-2, None), (-2, None)]
    rows = draw_unused_states(
        create_df(spark, BASKETS_SCHEMA, requests), make_pool(spark, "ABCDEFGH")
    ).collect()
    draws = {row.request_id: (row.n_used, row.drawn) for row in rows}
    assert len(rows) == 4002 and draws.pop(-1) == (8, None) and draws.pop(-2)[0] == 0
    outcome_counts = Counter(draws.values())
    miss_probability = (6 / 8) ** 10
    assert outcome_counts.keys() == {(6, "G"), (6, "H"), (6, None)}
    assert_binomial(outcome_counts[6, None], 4000, miss_probability)
    assert_binomial(outcome_counts[6, "G"], 4000, (1 - miss_probability) / 2)


def test_slot_falls_back_to_greedy_when_all_draws_are_already_in_slate(spark):
    items = "ABCDEFGHIJKL"
    model_df = create_df(
        spark,
        MODEL_SCHEMA,
        [("X", item, -float(rank)) for rank, item in enumerate(items)],
    )
    slots_df = recommend(
        make_requests(spark, 10_000, 10), model_df, pool=make_pool(spark, items)
    )
    explored_counts = dict(slots_df.where("explored").groupBy("item").count().collect())
    assert explored_counts.keys() == {"K", "L"}
    assert_binomial(sum(explored_counts.values()), 100_000, 0.1 * (1 - (10 / 12) ** 10))


@pytest.mark.parametrize(
    "exploration, pool, shown",
    [
        (Exploration(rate=1.0), "N", "N"),
        (Exploration(rate=0.0), "N", "A"),
        (Exploration(rate=1.0, tries=0), "N", "A"),
        (Exploration(rate=7.0), "", "A"),
    ],
)
def test_exploration_boundary_conditions(spark, exploration, pool, shown):
    model_df = create_df(spark, MODEL_SCHEMA, [("X", "A", 1.0)])
    slots_df = recommend(
        make_requests(spark, 50, 3), model_df, exploration, make_pool(spark, pool)
    )
    assert_rows(
        slots_df,
        [(request_id, 1, "A", shown, shown != "A") for request_id in range(50)],
    )


def test_slates_depend_on_seed_and_not_on_partitioning(spark):
    model_df = create_df(spark, MODEL_SCHEMA, [("X", "A", 1.0)])
    pool = make_pool(spark, "MNOPQ")

    def collect_slots(num_partitions, seed):
        requests_df = make_requests(spark, 200, 1).repartition(num_partitions)
        return set(
            recommend(requests_df, model_df, Exploration(0.5, seed), pool).collect()
        )

    assert (
        collect_slots(1, seed=3) == collect_slots(5, seed=3) != collect_slots(5, seed=4)
    )


def test_propensities_match_observed_impression_rates(spark):
    actions = [
        ("X", "A", 0.9),
        ("X", "A", 0.8),
        ("X", "B", 0.7),
        ("X", "unpooled", 0.6),
    ]
    pool = make_pool(spark, ["A", "B", "C", ""])
    exploration = Exploration(rate=0.6, tries=2)
    slots_df = recommend(
        make_requests(spark, 5000, 4),
        create_df(spark, MODEL_SCHEMA, actions),
        exploration,
        pool,
    )
    impressions_df = with_propensities(slots_df, pool, exploration)
    outcomes = impressions_df.groupBy("rank", "item", "propensity").count().collect()
    assert len(outcomes) == 4 * 3
    assert sum(outcome.propensity for outcome in outcomes) == pytest.approx(4)
    for _, _, propensity, count in outcomes:
        assert_binomial(count, 5000, propensity)
