import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from offerpath.operators.baskets import mine_association_rules
from tests.support import ShuffleBytesCounter, assert_rows, create_log_df, settings


def reference_rules(transactions: dict, min_baskets: int) -> list[tuple]:
    baskets = [
        basket for items in transactions.values() if (basket := set(items) - {None})
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return [
        (
            a,
            b,
            n,
            n / item_counts[a],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_rules_match_brute_force_reference(spark, min_baskets):
    rng = random.Random(0)
    items = [*map(str, range(30)), "", "a", "A", None]
    transactions = {str(i): rng.choices(items, k=rng.randint(1, 12)) for i in range(60)}
    transactions |= {
        None: items[:25],
        "guest": items * 2,
        "": items[5:30],
        "void": [None],
    }
    rules_df = mine_association_rules(
        create_log_df(spark, transactions), min_baskets, chunk_items=3
    )
    assert_rows(rules_df, reference_rules(transactions, min_baskets))


def test_full_catalogue_basket_is_counted_without_pair_explosion(spark):
    itemid = col("id").cast("string").alias("itemid")
    catalogue_df = spark.range(200_000).select(lit("guest").alias("transactid"), itemid)
    small_baskets_df = create_log_df(spark, dict.fromkeys("wxyz", "12")).select(
        *catalogue_df.columns
    )
    expected = [("1", "2", 5, 1.0, 1.0), ("2", "1", 5, 1.0, 1.0)]
    assert_rows(mine_association_rules(catalogue_df.union(small_baskets_df)), expected)


def test_empty_log_produces_no_rules(spark):
    assert_rows(mine_association_rules(create_log_df(spark, {})), [])


def test_infrequent_pairs_are_pruned_within_shuffle_budget(spark):
    rng = random.Random(1)
    items = [rng.randbytes(16).hex() for _ in range(2000)]
    transactions = {str(i): rng.sample(items, 30) for i in range(600)}
    shuffle_counter = ShuffleBytesCounter(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(
            mine_association_rules(create_log_df(spark, transactions)),
            reference_rules(transactions, 5),
        )
    assert shuffle_counter.shuffled_bytes() < 45 * (600 * 30 * 29 // 2)
