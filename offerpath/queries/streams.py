"""Queries that replay source tables through streaming jobs in three batches, with restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from offerpath.functions.clock import epoch_micros
from offerpath.queries import sql_parts as sql
from offerpath.sources.catalog import load_table
from offerpath.streaming.conversions import ConversionMatcher
from offerpath.streaming.ingest import LogIngest
from offerpath.streaming.online import OnlineLearner
from offerpath.streaming.replay import (
    Feed,
    arrival_order,
    compute_batch_boundaries,
    build_log_file_feed,
    replay,
    build_table_feed,
)
from offerpath.streaming.serving import CurrentOffers, MissMonitor, SlateServer
from offerpath.streaming.training import ModelRefresh, RunningCounts
from offerpath.workspace import new_job_folder


def _build_log_feed(spark: SparkSession, sf_dir: str, folder: str) -> Feed:
    log = load_table(spark, sf_dir, "translog").drop("remark", "channel")
    return build_table_feed(log, unix_date("delivered_on"), f"{folder}/translog")


def _build_arrival_feed(
    spark: SparkSession, sf_dir: str, table: str, folder: str
) -> Feed:
    return build_table_feed(
        load_table(spark, sf_dir, table), arrival_order(), f"{folder}/{table}"
    )


def stream_ingest_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest purchase lines from the import folder, loading each file once as it arrives."""
    job_folder = new_job_folder(spark, "stream-ingest")
    job = LogIngest(spark, job_folder)
    log_lines = load_table(spark, sf_dir, "log_lines")
    return replay(
        job, build_log_file_feed(log_lines, "import", f"{job_folder}/logs", job.watch)
    ).drop("seq")


STREAM_INGEST_LOG_FILES_SQL = f"""
WITH {sql.log_files_cte()}
SELECT file_name, fields[1] AS transactid, fields[2] AS itemid
FROM file_lines
WHERE header[1:3] = ['transactID', 'itemID', 'transType']
    AND fields[3] = '-1' AND NOT starts_with(fields[2], '__')"""


def stream_transition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain transition counts over a log stream with late, duplicate and out-of-order rows."""
    job_folder = new_job_folder(spark, "stream-counts")
    return replay(
        RunningCounts(spark, job_folder), _build_log_feed(spark, sf_dir, job_folder)
    )


STREAM_TRANSITION_COUNTS_SQL = (
    f"WITH {sql.PURCHASES}, {sql.counts()} SELECT * FROM counts"
)


def stream_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the model as monthly counts arrive and return the latest published version."""
    job_folder = new_job_folder(spark, "stream-refresh")
    counts = load_table(spark, sf_dir, "past_counts")
    counts_feed = build_table_feed(
        counts, unix_date("month_start"), f"{job_folder}/past_counts"
    )
    return replay(
        ModelRefresh(spark, job_folder, load_table(spark, sf_dir, "item_rewards")),
        counts_feed,
    )


STREAM_MODEL_REFRESH_SQL = (
    f"WITH {sql.STORED_SHARES}, {sql.values(4)} SELECT * FROM model"
)


def stream_slates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve exactly one epsilon-greedy slate per streamed request, across retries and restarts."""
    job_folder = new_job_folder(spark, "stream-slates")
    server = SlateServer(spark, job_folder, load_table(spark, sf_dir, "model_actions"))
    return replay(
        server, _build_arrival_feed(spark, sf_dir, "slate_requests", job_folder)
    )


def stream_current_offer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each transaction's latest item and best next offer from the log stream."""
    job_folder = new_job_folder(spark, "stream-current-offer")
    tracker = CurrentOffers(
        spark, job_folder, load_table(spark, sf_dir, "model_actions")
    )
    return replay(tracker, _build_log_feed(spark, sf_dir, job_folder))


STREAM_CURRENT_OFFER_SQL = f"""
WITH {sql.PURCHASES}, {sql.ranked_cte()}
SELECT transactid, itemid AS state, seq, conclusion AS offer
FROM purchases LEFT JOIN (FROM ranked WHERE rank = 1) ON premise = itemid
QUALIFY row_number() OVER (PARTITION BY transactid ORDER BY seq DESC, itemid DESC) = 1"""


def stream_offer_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the offer and purchase streams to find offers that converted within 30 minutes."""
    job_folder = new_job_folder(spark, "stream-conversions")
    offers_feed = _build_arrival_feed(spark, sf_dir, "served_offers", job_folder)
    return replay(
        ConversionMatcher(spark, job_folder),
        offers_feed,
        _build_log_feed(spark, sf_dir, job_folder),
    )


STREAM_OFFER_CONVERSIONS_SQL = f"""
WITH {sql.OFFERS}, {sql.PURCHASES}
SELECT request_id, slot, item, shown_at FROM offers SEMI JOIN purchases ON {sql.CONVERSION_CONDITION}"""


def stream_request_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the streamed requests per hour that get an empty or partial slate from the model."""
    job_folder = new_job_folder(spark, "stream-misses")
    monitor = MissMonitor(spark, job_folder, load_table(spark, sf_dir, "model_actions"))
    return replay(
        monitor, _build_arrival_feed(spark, sf_dir, "slate_requests", job_folder)
    )


STREAM_REQUEST_MISSES_SQL = f"""
WITH {sql.REQUESTS}, {sql.ranked_cte()},
supplied AS (
    SELECT asked_at, amount, (SELECT count(*) FROM ranked WHERE premise = state) AS supply
    FROM requests WHERE asked_at IS NOT NULL AND amount >= 1)
SELECT date_trunc('hour', asked_at) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (supply = 0) AS n_unanswered,
    count(*) FILTER (supply > 0 AND supply < amount) AS n_short,
    sum(greatest(amount - supply, 0))::BIGINT AS n_missing_slots
FROM supplied GROUP BY ALL"""


def learn_policy_online(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve requests while updating the live model from tap feedback; return the final values."""
    job_folder = new_job_folder(spark, "online-learning")
    model = load_table(spark, sf_dir, "model_actions")
    learner = OnlineLearner(
        spark, job_folder, model, load_table(spark, sf_dir, "item_rewards")
    )
    requests, served_offers = (
        load_table(spark, sf_dir, t) for t in ("slate_requests", "served_offers")
    )
    asked_at_micros = epoch_micros(col("asked_at"))
    shown_at_micros = epoch_micros(col("shown_at"))
    # Use the same batch boundaries for both feeds so that a tap only affects later slates.
    batch_boundaries = compute_batch_boundaries(
        requests.select(asked_at_micros).union(served_offers.select(shown_at_micros))
    )
    return replay(
        learner,
        build_table_feed(
            requests, asked_at_micros, f"{job_folder}/slate_requests", batch_boundaries
        ),
        build_table_feed(
            served_offers,
            shown_at_micros,
            f"{job_folder}/served_offers",
            batch_boundaries,
        ),
    )
