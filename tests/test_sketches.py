from offerpath.operators import sketches
from tests.guarantees import assert_frequent_pairs
from tests.support import assert_rows


def test_reach_sketches_stay_small_and_deduplicate_transactions_across_weeks(spark):
    def build_sketches(num_rows):
        log = spark.range(num_rows).selectExpr(
            "'' AS itemid",
            "string(id % 100000) AS transactid",
            "date_add(DATE '2025-01-06', int(id DIV 10000)) AS delivered_on",
        )
        return sketches.build_weekly_reach_sketches(log)

    baseline, with_duplicates = (
        sketches.estimate_reach(build_sketches(n)).first() for n in (100_000, 300_000)
    )
    assert baseline.n_transactions == with_duplicates.n_transactions
    assert abs(baseline.n_transactions - 100_000) < 5_000
    assert all(
        len(row.transactions) < 2**17 for row in build_sketches(300_000).collect()
    )


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    transitions = spark.range(0, 600_000, 1, 4).selectExpr(
        "IF(id % 2000 = 1, '', 'a>é') AS antecedent",
        "CASE WHEN id % 2000 = 1 THEN '' WHEN id % 4 = 0 THEN string(int(sqrt(id % 90001)))"
        " ELSE concat('rare', id) END AS consequent",
    )
    exact_counts = (
        transitions.where("consequent NOT LIKE 'rare%'")
        .groupBy(*transitions.columns)
        .count()
        .collect()
    )
    exact_counts = {row[:2]: row[2] for row in exact_counts}
    rare_counts = dict.fromkeys(range(600_000 - sum(exact_counts.values())), 1)
    assert_frequent_pairs(
        sketches.find_frequent_pairs(transitions).collect(), exact_counts | rare_counts
    )
    assert_rows(
        sketches.find_frequent_pairs(transitions.where("antecedent = 'none'")), []
    )
