"""Maintenance queries for stored counts, rewards and the live model, plus data quality checks."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerpath.operators import quality
from offerpath.plans.count_store import CountStore
from offerpath.plans.releases import LiveModel
from offerpath.plans.reports import set_aside
from offerpath.plans.reward_store import RewardStore
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import restore_release_files
from offerpath.sources.catalog import load_table
from offerpath.streaming.replay import arrival_order, with_batch_index
from offerpath.workspace import new_job_folder


def merge_count_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a log backfill and two weekly loads into the count store; return each load's deltas."""
    log = load_table(spark, sf_dir, "translog")
    delivered_on = col("delivered_on")
    load2_start = date(2025, 3, 17)
    load3_start = date(2025, 3, 24)
    load_filters = [
        delivered_on < load2_start,
        (delivered_on >= load2_start) & (delivered_on < load3_start),
        delivered_on >= load3_start,
    ]
    store = CountStore(spark, new_job_folder(spark, "count-store"))
    changes = []
    for load_no, load_filter in enumerate(load_filters, start=1):
        store.apply(log.where(load_filter), f"load-{load_no}")
        changes.append(
            store.changes(f"load-{load_no}").select(lit(load_no).alias("load_no"), "*")
        )
    return reduce(DataFrame.unionByName, changes)


MERGE_COUNT_INCREMENTS_SQL = f"""
WITH {sql.PURCHASES},
loads(load_no, ends) AS (VALUES (1, DATE '2025-03-17'), (2, DATE '2025-03-24'), (3, 'infinity')),
loaded AS (SELECT * FROM purchases JOIN loads ON delivered_on < ends),
{sql.counts("loaded", by="load_no,")},
compared AS (
    SELECT *, frequency AS delta FROM counts
    UNION ALL
    SELECT load_no + 1, antecedent, consequent, 0, -frequency FROM counts WHERE load_no < 3)
SELECT load_no, antecedent, consequent, sum(delta)::BIGINT AS delta,
    sum(frequency)::BIGINT AS frequency
FROM compared GROUP BY ALL HAVING sum(delta) <> 0"""


def publish_model_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a release, overwriting only the states it contains, and return the live model."""
    job_folder = new_job_folder(spark, "publish-release")
    live_model = LiveModel(spark, job_folder)
    live_model.store(load_table(spark, sf_dir, "model_actions"))
    live_model.publish(restore_release_files(spark, sf_dir, job_folder))
    return live_model.read()


PUBLISH_MODEL_RELEASE_SQL = f"""
WITH {sql.RELEASE}
SELECT *, 'release' AS origin FROM released
UNION ALL
SELECT *, 'live' FROM model_actions ANTI JOIN released USING (premise)"""


def apply_reward_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed in two batches, in arrival order, and return the reward table."""
    store = RewardStore(spark, new_job_folder(spark, "reward-store"))
    store.start_with(load_table(spark, sf_dir, "item_rewards"))
    change_feed = with_batch_index(
        load_table(spark, sf_dir, "reward_changes"), arrival_order(), 2
    )
    for batch_index in range(2):
        store.apply(
            change_feed.where(col("delivery") == batch_index).drop("delivery"),
            f"load-{batch_index}",
        )
    return store.read()


APPLY_REWARD_CHANGES_SQL = f"""
WITH {sql.REWARDS},
winners AS (
    SELECT state, reward, change_id FROM reward_changes
    WHERE state IS NOT NULL AND coalesce(isfinite(reward), true)
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM winners WHERE reward IS NOT NULL
UNION ALL
SELECT state, reward, NULL FROM rewards ANTI JOIN winners USING (state)"""


def log_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report log quality metrics per delivery date and quarantine rows excluded from training."""
    log = load_table(spark, sf_dir, "translog")
    quarantine_path = new_job_folder(spark, "dropped-lines")
    set_aside(
        quality.dropped_lines(log),
        quarantine_path,
        "log lines are no purchases of real items",
    )
    return quality.daily_log_quality(log)


LOG_QUALITY_REPORT_SQL = """
SELECT delivered_on, count(*) AS n_lines, count(*) FILTER (itemid IS NULL) AS n_null_item,
    count(*) FILTER (starts_with(itemid, '__')) AS n_service,
    count(*) FILTER (NOT starts_with(itemid, '__') AND transtype IS DISTINCT FROM '-1')
        AS n_other_type,
    count(*) FILTER (NOT starts_with(itemid, '__') AND transtype = '-1') AS n_kept,
    count(*) - count(DISTINCT translog) AS n_repeats,
    count(*) FILTER (ts::DATE < delivered_on) AS n_late,
    count(*) FILTER (transactid IS NULL) AS n_no_transaction
FROM translog GROUP BY delivered_on"""


def validate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation issues for each pair in the live model, for review before serving."""
    model = load_table(spark, sf_dir, "model_actions")
    return quality.find_model_problems(model, load_table(spark, sf_dir, "assortment"))


VALIDATE_MODEL_SQL = """
WITH findings AS (
    SELECT premise, conclusion, unnest([
        if(count(*) > 1, 'repeated', NULL),
        if(count(DISTINCT value) FILTER (isfinite(value)) > 1, 'conflicting', NULL),
        if(bool_or(NOT isfinite(value)), 'not_finite', NULL),
        if(premise = conclusion, 'self_offer', NULL),
        if(itemid IS NULL, 'unknown_item', NULL),
        if(itemid IS NOT NULL AND on_offer IS NOT TRUE, 'not_on_offer', NULL),
        if(conclusion NOT IN (SELECT premise FROM model_actions), 'dead_end', NULL)
    ]) AS problem
    FROM model_actions LEFT JOIN assortment ON itemid = conclusion
    GROUP BY premise, conclusion, itemid, on_offer)
SELECT * FROM findings WHERE problem IS NOT NULL"""
