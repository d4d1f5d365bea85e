"""Test the query plan properties that matter on a cluster, especially under key skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from offerpath.operators import blocks
from offerpath.operators.joins import lookup
from offerpath.operators.policy import top_actions
from offerpath.operators.transactions import split_into_visits
from offerpath.operators.transitions import (
    count_transitions,
    count_triples,
    neighbour_pairs,
    with_probabilities,
)
from offerpath.operators.values import FitSettings, action_values
from offerpath.queries.serving import top_k_actions
from offerpath.queries.transitions import transition_counts
from tests.support import settings

BLOCK_SETTINGS_1000_ROWS = {
    blocks.BLOCK_ROWS_SETTING: 1000,
    blocks.SMALL_INPUT_SETTING: 0,
}

# Makes a few thousand rows behave like tables that span many files and cannot be broadcast.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def hot_lines(spark):
    """Return a skewed log: a third of the rows share a transaction, and another third are identical."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'guest' WHEN 1 THEN 'stuck' ELSE string(id DIV 20) END transactid",
        "IF(id % 3 = 1, 0, id) AS seq",
        "IF(id % 3 = 1, 'same', string(id % 101)) AS itemid",
    )


def get_max_block_size(df, split_points) -> int:
    sizes = (
        split_points.assign_overlapping_blocks(df)
        .groupBy("transactid", blocks.BLOCK)
        .count()
    )
    return sizes.agg(F.max("count")).first()[0]


def test_block_size_is_bounded_for_long_transactions_and_duplicates(spark, hot_lines):
    with settings(spark, BLOCK_SETTINGS_1000_ROWS):
        split_points = blocks.find_split_points(
            hot_lines, ["transactid"], ["seq", "itemid"]
        )
    assert {row.transactid for row in split_points.table.collect()} == {
        "guest",
        "stuck",
    }
    assert get_max_block_size(hot_lines, split_points) < 2500


def test_blocks_grow_when_split_point_limit_is_reached(spark, hot_lines, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_CUTS", 15)
    with settings(spark, BLOCK_SETTINGS_1000_ROWS):
        split_points = blocks.find_split_points(
            hot_lines, ["transactid"], ["seq", "itemid"]
        )
    assert sum(len(row["_cuts"]) for row in split_points.table.collect()) <= 15
    assert get_max_block_size(hot_lines, split_points) < 10_000


def test_count_transitions_shuffles_input_once_with_blocks(spark, hot_lines, capsys):
    with settings(spark, BLOCK_SETTINGS_1000_ROWS):
        plan = get_final_plan(count_transitions(hot_lines), capsys)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan)
    assert shuffle_keys == [("antecedent", "consequent"), ("transactid", blocks.BLOCK)]


@pytest.mark.parametrize(
    "operator", [neighbour_pairs, count_triples, split_into_visits]
)
def test_chained_window_operations_shuffle_input_once(
    spark, hot_lines, capsys, operator
):
    with settings(spark, BLOCK_SETTINGS_1000_ROWS):
        operator(hot_lines.withColumn("ts", timestamp_seconds("seq"))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(transactid") == 1


def test_lookup_against_own_aggregate_uses_skew_join(spark, capsys):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) key", "id"
    )
    with settings(spark, LARGE_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"]), capsys
        )


def test_lookup_on_non_nullable_key_uses_skew_join(spark, capsys):
    df = spark.range(0, 30_000, 1, 8).selectExpr("IF(id < 10000, 0, id) AS key", "id")
    with settings(spark, LARGE_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"]), capsys
        )


def build_graph(spark, consequent_expr: str):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "string(id DIV 3) AS antecedent",
        f"{consequent_expr} AS consequent",
        "id + 1 AS frequency",
    )


def test_every_sweep_uses_skew_join_for_hot_consequent(spark, capsys):
    counts = build_graph(spark, "IF(id % 3 = 0, '7', string(id * 7 % 10000))")
    with settings(spark, BLOCK_SETTINGS_1000_ROWS | LARGE_JOIN_CONF):
        model = action_values(with_probabilities(counts), settings=FitSettings(depth=4))
        assert get_final_plan(model, capsys).count("skew=true") == 3


def test_sweeps_reuse_edge_shuffle_for_balanced_graph(spark, capsys):
    counts = build_graph(spark, "string(id * 7 % 10000)")
    with settings(
        spark, BLOCK_SETTINGS_1000_ROWS | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        model = action_values(with_probabilities(counts), settings=FitSettings(depth=4))
        plan = get_final_plan(top_actions(model, 3), capsys)
    assert plan.count("ShuffledHashJoin") == 3
    assert plan.count("ReusedExchange") == 2


def test_top_k_prunes_before_shuffle(spark, shop, capsys):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(top_k_actions(spark, shop), capsys),
    )


def test_log_scan_uses_predicate_pushdown_and_column_pruning(spark, shop, capsys):
    transition_counts(spark, shop).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(transtype,-1)" in plan
    assert (
        "ReadSchema: struct<transactid:string,itemid:string,transtype:string,seq:bigint>"
        in plan
    )
