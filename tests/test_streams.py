import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerpath.operators.exploration import Exploration
from offerpath.operators.transitions import count_transitions
from offerpath.plans.serving import recommend
from offerpath.queries.streams import learn_policy_online
from offerpath.sources.catalog import load_table
from offerpath.streaming.conversions import ConversionMatcher
from offerpath.streaming.ingest import LogIngest
from offerpath.streaming.online import OnlineLearner
from offerpath.streaming.replay import replay, build_table_feed
from offerpath.streaming.serving import CurrentOffers, MissMonitor
from offerpath.streaming.training import ModelRefresh, RunningCounts
from tests.support import (
    COUNTS_SCHEMA,
    LOG_SCHEMA,
    MODEL_SCHEMA,
    REQUESTS_SCHEMA,
    ShuffleBytesCounter,
    assert_rows,
    crash_before_commit,
    create_df,
    settings,
    get_tables_dir,
    write_files,
)

NOON = datetime(2025, 1, 6, 12)


class StreamSourceDir:
    """A Parquet streaming source directory that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._path = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def add(self, *rows):
        df = create_df(self._spark, self._schema, rows)
        df.coalesce(1).write.mode("append").parquet(self._path)
        return self.stream


def process_available_data(job, *streams):
    job.start(*streams).awaitTermination()
    return job.read()


def run_with_commit_failure(job, table_name, *streams):
    with crash_before_commit(table_name), pytest.raises(StreamingQueryException):
        process_available_data(job, *streams)


def test_ingest_loads_files_once_regardless_of_age_and_quarantines_unknown_headers(
    spark, tmp_path
):
    header = "transactID|itemID|transType|till\n"
    folder = tmp_path / "till logs"
    write_files(
        folder,
        {"1.csv": f"{header}t|A|-1\nt|A|-1\n", "run=2/9.csv": f"{header}x|X|-1\n"},
    )
    job = LogIngest(spark, f"{tmp_path}/job")
    stream = job.watch(str(folder))
    process_available_data(job, stream)
    write_files(
        folder, {"2 b.txt": f"{header}t|B|-1\n", "3.csv": f"a|b|c\nu|C|-1\n{header}"}
    )
    os.utime(folder / "2 b.txt", (NOON.timestamp(), NOON.timestamp()))
    run_with_commit_failure(job, "lines", stream)
    log = process_available_data(job, stream)
    assert_rows(log.drop("seq"), [("1.csv", "t", "A")] * 2 + [("2 b.txt", "t", "B")])
    assert_rows(count_transitions(log), [("A", "B", 1)])
    assert_rows(job.quarantine.read(), [("3.csv", ["a", "b", "c"])])


def test_crash_between_merge_and_publish_does_not_double_count(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "in", COUNTS_SCHEMA)
    job = ModelRefresh(spark, f"{tmp_path}/job")
    process_available_data(job, source.add(("A", "B", 1)))
    run_with_commit_failure(job, "model", source.add(("A", "C", 3)))
    assert_rows(job.read(), [("A", "B", 1.0)])
    assert_rows(
        process_available_data(job, source.stream), [("A", "B", 0.25), ("A", "C", 0.75)]
    )


def test_running_job_processes_rows_as_they_arrive(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "in", LOG_SCHEMA)
    job = RunningCounts(spark, f"{tmp_path}/job")
    query = job.start(source.stream, interval="100 milliseconds")
    try:
        for seq, item in enumerate("AB"):
            source.add(("t", item, "-1", seq))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("A", "B", 1)])


def test_ingest_loads_hidden_files_and_requires_header_on_first_line(spark, tmp_path):
    text = "transactID|itemID|transType\nt|A|-1\n"
    job = LogIngest(spark, f"{tmp_path}/job")
    stream = job.watch(
        write_files(tmp_path / "logs", {"_2.csv": text, "3.csv": f"\n{text}"})
    )
    process_available_data(job, stream)
    write_files(tmp_path / "logs", {".2.csv": text})
    assert_rows(
        process_available_data(job, stream).drop("seq"),
        [("_2.csv", "t", "A"), (".2.csv", "t", "A")],
    )
    assert_rows(job.quarantine.read().select("file_name"), [("3.csv",)])


def test_replay_produces_three_batches_despite_outlier(spark, tmp_path):
    job = CurrentOffers(spark, f"{tmp_path}/job", create_df(spark, MODEL_SCHEMA, []))
    log = create_df(
        spark,
        LOG_SCHEMA,
        [("t", item, "-1", seq) for seq, item in zip([-999, 1, 2], "ABC")],
    )
    assert_rows(
        replay(job, build_table_feed(log, col("seq"), str(tmp_path))),
        [("t", "C", 2, None)],
    )
    assert len(list((tmp_path / "job/checkpoint/commits").glob("[0-9]"))) == 3
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_row_does_not_overwrite_current_item(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "in", LOG_SCHEMA)
    job = CurrentOffers(
        spark, f"{tmp_path}/job", create_df(spark, MODEL_SCHEMA, [("B", "next", 1.0)])
    )
    process_available_data(job, source.add((None, "B", "-1", 5), ("t", "B", "-1", 5)))
    offers = process_available_data(
        job, source.add((None, "Z", "-1", 4), ("t", "C", "-1", 5))
    )
    assert_rows(offers, [(None, "B", 5, "next"), ("t", "C", 5, None)])


def test_late_requests_update_past_hours_and_retries_are_deduplicated(spark, tmp_path):
    source = StreamSourceDir(
        spark, tmp_path / "in", f"{REQUESTS_SCHEMA}, asked_at timestamp_ntz"
    )
    job = MissMonitor(
        spark, f"{tmp_path}/job", create_df(spark, MODEL_SCHEMA, [("A", "B", 1.0)])
    )
    next_year = NOON + timedelta(days=365)
    process_available_data(job, source.add((1, "A", 3, NOON), (2, "A", 1, next_year)))
    run_with_commit_failure(
        job,
        "hours",
        source.add((1, "A", 3, NOON), (3, None, 4, NOON + timedelta(minutes=59))),
    )
    assert_rows(
        process_available_data(job, source.stream),
        [(NOON, 2, 1, 1, 6), (next_year, 1, 0, 0, 0)],
    )


def test_conversions_are_matched_once_regardless_of_arrival_order(spark, tmp_path):
    shown_at = NOON + timedelta(minutes=10)
    microsecond = timedelta(microseconds=1)
    max_delay = timedelta(minutes=30)
    delays = {
        "early": -microsecond,
        "at once": 0 * microsecond,
        "just": max_delay,
        "late": max_delay + microsecond,
    }
    offers = [(n, 1, item, "t", shown_at) for n, item in enumerate(delays)] + [
        (9, 1, "x", None, shown_at)
    ]
    purchases = [
        ("t", item, "-1", 1, shown_at + delay) for item, delay in delays.items()
    ]
    purchases += [
        (None, "x", "-1", 1, shown_at),
        ("t", "early", "-1", 1, shown_at + max_delay + microsecond),
    ]
    schema = "request_id bigint, slot int, item string, transactid string, shown_at timestamp_ntz"
    served = StreamSourceDir(spark, tmp_path / "served", schema)
    log = StreamSourceDir(spark, tmp_path / "log", f"{LOG_SCHEMA}, ts timestamp_ntz")
    job = ConversionMatcher(spark, f"{tmp_path}/job")

    expected = [(1, 1, "at once", shown_at), (2, 1, "just", shown_at)]
    assert_rows(
        process_available_data(job, served.add(*offers[2:]), log.add(*purchases[:2])),
        [],
    )
    assert_rows(
        process_available_data(job, served.add(*offers[:2]), log.add(*purchases[2:])),
        expected,
    )
    assert_rows(
        process_available_data(job, served.stream, log.add(purchases[2])), expected
    )


def test_tapped_exploration_item_is_promoted_in_later_slates(spark, tmp_path):
    requests = StreamSourceDir(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    schema = "request_id bigint, slot int, state string, item string, tapped boolean"
    served = StreamSourceDir(spark, tmp_path / "served", schema)
    model = create_df(spark, MODEL_SCHEMA, [("A", "old", 1.0), ("new", "Z", 0.4)])
    job = OnlineLearner(
        spark,
        f"{tmp_path}/job",
        model,
        {"new": 4},
        exploration=Exploration(0),
        prior_offers=2,
    )
    feedback = [
        (7, 1, "A", "old", False),
        (7, 2, "A", "new", True),
        (8, 1, "A", "old", None),
    ]
    process_available_data(job, requests.add((1, "A", 1)), served.add(*feedback))
    updated_model = process_available_data(
        job, requests.add((1, "A", 1), (2, "A", 1)), served.add(*feedback)
    )

    assert_rows(
        job.slates.read().select("request_id", "item"), [(1, "old"), (2, "new")]
    )
    expected = [
        ("A", "old", (2 * 1.0 + 0) / 3, 1, 0, 1),
        ("A", "new", (2 * 0.0 + 4 + 0.5 * 0.4) / 3, 1, 1, 1),
        ("new", "Z", 0.4, 0, 0, 0),
    ]
    assert_rows(updated_model, expected)


def test_online_learning_is_independent_of_input_partitioning(spark, tmp_path):
    tables_dir = get_tables_dir("sf0.001")
    for name in ("slate_requests", "served_offers", "model_actions", "item_rewards"):
        load_table(spark, tables_dir, name).repartition(4).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor() as pool:
        baseline, repartitioned = pool.map(
            lambda path: learn_policy_online(spark, path), [tables_dir, str(tmp_path)]
        )
    assert_rows(baseline, repartitioned)
    slots = recommend(
        *(load_table(spark, tables_dir, t) for t in ("slate_requests", "model_actions"))
    )
    assert baseline.agg(F.sum("n_served")).first()[0] >= slots.count()


def test_conversion_matching_shuffles_purchases_at_most_twice(spark, tmp_path):
    transactions = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 512) AS transactid"
    )
    now = lit(NOON.isoformat()).cast("timestamp_ntz")
    log = transactions.selectExpr(
        "transactid", "'A' itemid", "'-1' transtype", "id seq"
    )
    served = transactions.where("id < 10").selectExpr(
        "transactid", "id request_id", "1 slot", "'A' item"
    )
    job = ConversionMatcher(spark, str(tmp_path))
    shuffle_counter = ShuffleBytesCounter(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job.apply(
            job.prepare(served.withColumn("shown_at", now), log.withColumn("ts", now)),
            "all",
        )
    assert_rows(job.read(), [(request_id, 1, "A", NOON) for request_id in range(10)])
    assert shuffle_counter.shuffled_bytes() < 3 * 128 * 20_000
