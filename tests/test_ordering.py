import random
from itertools import groupby

from pyspark.sql.functions import col

from offerpath.operators.ordering import OrderedGroups, with_successor
from offerpath.operators.ranking import rank_all, rank_top
from tests.support import assert_rows, create_df, settings


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def test_window_operations_match_python_reference(spark, any_blocks):
    rng = random.Random(1)
    sort_values = [None, *rng.sample(range(-(2**62), 2**62, 2**50), 199)]
    keys = ["hot", "hot", "hot", None, "", "rare"]
    rows = [
        (rng.choice(keys), sort_value, rng.choice([*"ab", None]))
        for sort_value in sort_values
    ]
    rows += [
        ("gaps", sort_value, "x" if sort_value == 3 else None)
        for sort_value in range(40)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: nulls_first_key(*row[:2])), lambda r: r[0]
    ):
        previous, non_null_count = None, 0
        for position, row in enumerate(group, start=1):
            non_null_count += row[2] is not None
            expected.append((*row, previous, position, non_null_count))
            previous = row[2] or previous

    df = create_df(spark, "key string, place bigint, text string", rows)
    result = (
        OrderedGroups.of(df, ["key"], ["place"])
        .with_previous("previous", "text")
        .with_position("position")
        .with_running_total("filled", col("text").isNotNull().cast("int"))
    )
    assert_rows(result.rows(), expected)


def test_duplicate_rows_get_distinct_positions(spark, any_blocks):
    duplicates = create_df(spark, "key string, place int", [("same", 1)] * 60)
    numbered = (
        OrderedGroups.of(duplicates, ["key"], ["place"])
        .with_position("position")
        .rows()
    )
    assert_rows(numbered, [("same", 1, position) for position in range(1, 61)])


def test_ranking_orders_by_score_then_item(spark, any_blocks):
    rng = random.Random(2)
    rows = [
        ("s", rng.choice([0.5, -1.0, 0.0, 2.0]), f"item{n % 25}") for n in range(60)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    df = create_df(spark, "key string, score double, item string", rows)

    assert_rows(rank_all(df, ["key"], "score", "item"), expected)
    assert_rows(rank_top(df, ["key"], "score", "item", 7), expected[:7])
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 5}):
        assert_rows(rank_top(df, ["key"], "score", "item", 7), expected[:7])


def test_with_successor_deduplicates_rows_with_or_without_blocks(spark, any_blocks):
    sort_values = [None, *range(40)]
    df = create_df(
        spark,
        "key string, place int",
        [("hot", sort_value) for sort_value in sort_values] * 3,
    )
    expected = [("hot", *pair) for pair in zip(sort_values, [*sort_values[1:], None])]
    assert_rows(with_successor(df, ["key"], ["place"], "place", "next"), expected)
