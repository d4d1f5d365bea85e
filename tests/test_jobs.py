import random
from datetime import datetime
from unittest.mock import patch

import pytest

from offerpath import cli
from offerpath.checks import InputError
from offerpath.operators import values
from offerpath.operators.transitions import count_transitions, with_probabilities
from offerpath.plans import training
from offerpath.plans.count_store import CountStore
from offerpath.plans.releases import LiveModel, import_release
from offerpath.plans.resumable import ResumableFit
from offerpath.plans.reward_store import RewardStore
from offerpath.sources.models import import_model
from offerpath.sources.tables import Table
from tests.support import (
    COUNTS_SCHEMA,
    LOG_SCHEMA,
    MODEL_SCHEMA,
    NAN,
    REQUESTS_SCHEMA,
    REWARDS_SCHEMA,
    SimulatedCrash,
    assert_rows,
    crash_before_commit,
    create_df,
    create_log_df,
    write_files,
)


def test_cli_trains_and_serves(spark, tmp_path, caplog):
    files = {
        "1.csv": "transactID|itemID|transType\nt|Z|-1\nu|Z|-1\nt|__bag|-1\nt|B|-1\n",
        "2.txt": "basket|item|type|till\nu|B|-1|9\nt|A|-1|9\nu|A|1|9\nu|D|-1|9\n",
    }
    cli.main(["train", write_files(tmp_path / "import", files), f"{tmp_path}/model"])
    expected = [("Z", "B", 1.25), ("B", "A", 0.5), ("B", "D", 0.5)]
    assert_rows(import_model(spark, f"{tmp_path}/model"), expected)
    assert "2.txt is read by position" in caplog.text

    create_df(spark, REQUESTS_SCHEMA, [(1, "B", 5)]).write.parquet(
        f"{tmp_path}/requests"
    )
    paths = [f"{tmp_path}/{name}" for name in ("model", "requests", "out")]
    cli.main(["serve", *paths, "--exploration-rate", "0"])
    slates = Table(spark, f"{tmp_path}/out/slates").read()
    assert_rows(slates, [(1, 1, "A", "A", False), (1, 2, "D", "D", False)])


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "greedy_action: The highest-valued action" in capsys.readouterr().out
    model = create_df(spark, MODEL_SCHEMA, [("A", "B", 0.7), ("A", "C", 0.2)])
    model.write.parquet(f"{tmp_path}/model_actions.parquet")
    cli.main(["query", "greedy_action", str(tmp_path), f"{tmp_path}/out"])
    assert_rows(spark.read.parquet(capsys.readouterr().out.strip()), [("A", "B", 0.7)])


def test_cli_reports_missing_input_directory(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["train", f"{tmp_path}/nowhere", f"{tmp_path}/model"])
    assert "does not exist" in capsys.readouterr().err


def test_train_rewarded_reports_invalid_rewards(spark, tmp_path):
    rewards = create_df(
        spark, REWARDS_SCHEMA, [("A", None), ("B", NAN), ("#END#", -4.0)]
    )
    paths = f"{tmp_path}/model", f"{tmp_path}/report"
    training.train_rewarded(
        create_log_df(spark, {"t": "AB"}), rewards, *paths, training.JOB_SETTINGS
    )
    assert_rows(import_model(spark, paths[0]), [("A", "B", -1.0), ("B", "#END#", -4.0)])
    assert_rows(Table(spark, paths[1]).read(), [("A", None), ("B", NAN)])


def test_publish_best_offers_requires_numeric_seq(spark, tmp_path):
    with pytest.raises(InputError, match="column seq is string"):
        training.publish_best_offers(
            create_df(spark, LOG_SCHEMA.replace("bigint", "string"), []), tmp_path
        )


def test_retraining_one_channel_preserves_other_channels(spark, tmp_path):
    def publish(rows, **options):
        log = create_df(spark, f"{LOG_SCHEMA}, channel string", rows)
        fit_settings = values.FitSettings(depth=1)
        return training.publish_channel_models(
            log, str(tmp_path), fit_settings, **options
        )

    publish(
        [
            ("t", item, "-1", seq, ["web", None][seq % 2])
            for seq, item in enumerate("ABCD")
        ]
    )
    models = publish(
        [("u", "X", "-1", 1, "web"), ("u", "Y", "-1", 2, "web")], keep_others=True
    )
    assert_rows(models.read(), [("web", "X", "Y", 1.0), (None, "B", "D", 1.0)])


def test_fit_resumes_from_checkpoint_only_with_same_settings_and_counts(
    spark, tmp_path
):
    counts = create_df(
        spark,
        COUNTS_SCHEMA,
        [("A", "B", 3), ("A", "A", 1), ("B", "A", 1), ("B", "#END#", 1)],
    )
    fit_settings = values.FitSettings(depth=6)
    initial_fit = ResumableFit(spark, str(tmp_path), fit_settings)
    assert not initial_fit.run(counts, stop_at_depth=4)
    assert initial_fit.saved_depth() == 4 and not initial_fit.model.exists()

    with pytest.raises(InputError, match="other discount"):
        ResumableFit(spark, str(tmp_path), values.FitSettings(0.9, 6)).run(counts)
    resumed_fit = ResumableFit(spark, str(tmp_path), fit_settings)
    with pytest.raises(InputError, match="other counts"):
        resumed_fit.run(counts.where("frequency = 1"))
    with patch.object(values, "sweep", wraps=values.sweep) as sweep_spy:
        assert resumed_fit.run(counts.repartition(3))
    assert sweep_spy.call_count == 1
    uninterrupted_model = values.action_values(
        with_probabilities(counts), settings=fit_settings
    )
    assert_rows(resumed_fit.model.read(), uninterrupted_model)


def test_late_row_retracts_transition_exactly_once_after_crash(spark, tmp_path):
    store = CountStore(spark, str(tmp_path))
    store.apply(
        create_df(spark, LOG_SCHEMA, [(None, "A", "-1", 1), (None, "C", "-1", 3)]),
        "early",
    )
    late_batch = create_df(spark, LOG_SCHEMA, [(None, "B", "-1", 2)])
    with crash_before_commit("counts"), pytest.raises(SimulatedCrash):
        store.apply(late_batch, "late")
    assert_rows(store.read(), [("A", "C", 1)])
    for _ in range(2):
        CountStore(spark, str(tmp_path)).apply(late_batch, "late")
    assert_rows(store.read(), [("A", "B", 1), ("B", "C", 1)])
    assert_rows(
        store.changes("late"), [("A", "C", -1, 0), ("A", "B", 1, 1), ("B", "C", 1, 1)]
    )


def test_incremental_counts_match_full_recompute_after_each_batch(
    spark, tmp_path, any_blocks
):
    rng = random.Random(6)
    store = CountStore(spark, str(tmp_path))
    all_rows = []
    for batch_id, positions in enumerate([range(40), range(15, 22), range(38, 50)]):
        batch_rows = [
            (
                rng.choice(["guest", "guest", None, *"uvw"]),
                item,
                "-1",
                rng.choice(positions),
            )
            for item in rng.choices("ABCDE", k=2 * len(positions))
        ]
        all_rows += batch_rows
        store.apply(create_df(spark, LOG_SCHEMA, batch_rows), f"load-{batch_id}")
        assert_rows(
            store.read(), count_transitions(create_df(spark, LOG_SCHEMA, all_rows))
        )


def test_stale_change_does_not_restore_deleted_reward(spark, tmp_path):
    def create_changes_df(*changes):
        rows = [(*change[:3], datetime(2025, 1, change[3])) for change in changes]
        return create_df(
            spark, f"change_id bigint, {REWARDS_SCHEMA}, changed_at timestamp_ntz", rows
        )

    store = RewardStore(spark, str(tmp_path))
    store.start_with(
        create_df(
            spark, REWARDS_SCHEMA, [("gone", 1.0), ("kept", 2.0), ("unusable", NAN)]
        )
    )
    first_batch = create_changes_df(
        (1, "gone", None, 9),
        (3, "tied", 3.0, 5),
        (4, None, 1.0, 5),
        (5, "kept", NAN, 5),
    )
    store.apply(first_batch, "first")
    store.apply(create_changes_df((6, "gone", 7.0, 8), (2, "tied", 9.0, 5)), "second")
    store.apply(first_batch, "first")
    assert_rows(store.read(), [("kept", 2.0, None), ("tied", 3.0, 3)])
    assert_rows(store.quarantine.read().select("change_id"), [(4,), (5,)])


@pytest.fixture
def release(tmp_path):
    # Synthetic release with one valid and one malformed record.
    return write_files(
        tmp_path / "release", {"1.csv": "premise,conclusion,value\nA,N,1\nB,N,x\n"}
    )


def test_release_atomically_replaces_all_actions_of_updated_states(
    spark, tmp_path, release
):
    live_model = LiveModel(spark, f"{tmp_path}/live")
    live_model.store(
        create_df(
            spark, MODEL_SCHEMA, [("A", "X", 0.5), ("A", "Y", 0.4), ("B", "X", NAN)]
        )
    )
    original_rows = live_model.read().collect()
    with pytest.raises(InputError, match="lacks value"):
        live_model.publish(
            write_files(tmp_path / "broken", {"1.csv": "premise,conclusion\nA,N\n"})
        )
    with crash_before_commit("model"), pytest.raises(SimulatedCrash):
        live_model.publish(release)
    assert_rows(live_model.read(), original_rows)
    for _ in range(2):
        live_model.publish(release)
        assert_rows(
            live_model.read(), [("A", "N", 1.0, "release"), ("B", "X", NAN, "live")]
        )
    assert_rows(
        Table(spark, live_model.quarantine_path).read(),
        [("1.csv", "B", "N", "x", "bad_value")],
    )


def test_malformed_record_fails_strict_import_and_is_quarantined_otherwise(
    spark, tmp_path, release
):
    paths = f"{tmp_path}/model", f"{tmp_path}/quarantine"
    with pytest.raises(InputError, match="no number: 'x'"):
        import_release(spark, release, *paths, strict=True)
    assert not Table(spark, paths[0]).exists()
    import_release(spark, release, *paths)
    assert_rows(Table(spark, paths[0]).read(), [("A", "N", 1.0)])
