import random

import pytest

from offerpath.operators import policy, slates
from tests.support import (
    INFINITY,
    MODEL_SCHEMA,
    NAN,
    REQUESTS_SCHEMA,
    assert_rows,
    create_df,
    create_log_df,
)


@pytest.fixture
def model(spark):
    rows = [("X", "A", 0.1), ("X", "B", 0.2), ("X", "C", 0.3)]
    rows += [("X", "D", NAN), ("X", "E", INFINITY)]
    rows += [
        ("tie", "B", 0.0),
        ("tie", "A", -0.0),
        ("tie", "B", 0.0),
        ("broken", "A", NAN),
    ]
    return create_df(spark, MODEL_SCHEMA, [*rows, ("", "A", -0.2), ("", "B", -0.1)])


def test_greedy_action_ignores_non_finite_values(model):
    assert_rows(
        policy.greedy_actions(model),
        [("X", "C", 0.3), ("tie", "A", 0.0), ("", "B", -0.1)],
    )


def test_action_lists_keep_duplicates_and_support_pagination(model):
    nested = policy.nest_actions(model).where("state = 'tie'")
    assert_rows(nested, [("tie", 3, [("A", 0.0), ("B", 0.0), ("B", 0.0)])])
    paginated = policy.paginate_actions(model, 2).where("state = 'X'")
    assert_rows(
        paginated, [("X", 1, 2, [("C", 0.3), ("B", 0.2)]), ("X", 2, 1, [("A", 0.1)])]
    )


def test_greedy_slates_return_top_offers_once_per_request(spark, model):
    servable = [(1, "X", 2), (1, "X", 2), (2, "X", 2**31 - 1), (3, "", 1)]
    unservable = [
        (4, "X", 0),
        (5, "X", -1),
        (6, "X", None),
        (7, None, 3),
        (8, "broken", 3),
    ]
    requests = create_df(spark, REQUESTS_SCHEMA, servable + unservable)
    result = slates.build_greedy_slates(requests, policy.ranked_actions(model)).drop(
        "value"
    )
    expected = [
        (1, 1, "C"),
        (1, 2, "B"),
        (2, 1, "C"),
        (2, 2, "B"),
        (2, 3, "A"),
        (3, 1, "B"),
    ]
    assert_rows(result, expected)


def test_filtered_slates_replace_basket_items_with_lower_ranked_items(
    spark, any_blocks
):
    rng = random.Random(5)
    items = [f"i{index:02d}" for index in range(40)]
    actions = [("i00", rng.choice(items), float(rng.randrange(8))) for _ in range(90)]
    allowed = items[:34]
    requests = [
        (
            request_id,
            "i00",
            rng.choice([1, 3, 9, 2**31 - 1]),
            rng.choices([*items, None], k=size),
        )
        for request_id, size in enumerate(range(0, 120, 4))
    ]
    requests += [(99, "i00", 2, None), requests[5]]
    max_values = {
        item: max(v for _, other, v in actions if other == item)
        for _, item, _ in actions
    }
    ranked_items = sorted(
        max_values.keys() & allowed, key=lambda item: (-max_values[item], item)
    )
    expected = {
        (request_id, rank, item, max_values[item])
        for request_id, state, amount, used_states in requests
        for rank, item in enumerate(
            [i for i in ranked_items if i not in [state, *(used_states or [])]], 1
        )
        if rank <= amount
    }
    result = slates.build_filtered_slates(
        create_df(spark, f"{REQUESTS_SCHEMA}, used_states array<string>", requests),
        create_df(spark, MODEL_SCHEMA, actions),
        create_df(spark, "state string", [(item,) for item in allowed]),
    )
    assert_rows(result, expected)


def test_fallback_uses_first_non_empty_candidate_list(spark, model):
    item_categories = [
        ("X", "tea"),
        ("new", "tea"),
        ("green", "tea"),
        ("lonely", "unsold"),
        ("plain", None),
    ]
    states = ["X", "new", "lonely", "plain", None]
    result = slates.build_slates_with_fallback(
        create_df(
            spark,
            REQUESTS_SCHEMA,
            [(request_id, state, 1) for request_id, state in enumerate(states)],
        ),
        model,
        create_df(spark, "itemid string, category string", item_categories),
        create_log_df(spark, {"t": ["milk", "green", "milk", "plain"]}),
    )
    overall_rows = [(request_id, 1, "milk", "overall") for request_id in (2, 3, 4)]
    assert_rows(
        result, [(0, 1, "C", "model"), (1, 1, "green", "category"), *overall_rows]
    )
