import pytest
from pyspark.ml import Pipeline, PipelineModel

from offerpath.checks import InputError
from offerpath.plans import stages
from offerpath.plans.training import train_from_folder
from offerpath.queries.inputs import restore_log_files
from offerpath.sources.logs import LogFolder
from offerpath.sources.models import import_model
from tests.support import REWARDS_SCHEMA, assert_rows, create_df, get_tables_dir

EXPECTED_MODEL = [("A", "B", 1.25), ("B", "C", 0.5), ("B", "D", 0.5)]


@pytest.fixture
def log(spark):
    """Return interleaved transactions with point-of-sale column names, ordered only by row position."""
    rows = zip("12112212", ["A", "A", "A", "B", "__bag", "B", "C", "D"], ["-1"] * 8)
    return create_df(spark, "transactID string, itemID string, transType string", rows)


def test_stage_output_matches_declared_schema(log):
    *transformers, estimator = stages.build_training_pipeline(depth=4).getStages()
    df = log
    for stage in transformers:
        declared_schema = stage.transformSchema(df.schema)
        df = stage.transform(df)
        assert declared_schema.simpleString() == df.schema.simpleString()
    model = estimator.fit(df).values
    assert (
        estimator.transformSchema(df.schema).simpleString()
        == model.schema.simpleString()
    )
    assert_rows(model, EXPECTED_MODEL)


def test_stages_reject_input_with_missing_columns(spark):
    for stage in [
        *stages.build_training_pipeline().getStages(),
        stages.ActionValueModel(),
    ]:
        run_stage = getattr(stage, "fit", None) or stage.transform
        with pytest.raises(InputError, match="is missing"):
            run_stage(spark.range(1))


def test_stages_sort_by_configured_order_columns(spark):
    schema = "transactid string, itemid string, transtype string, seq int, minute int"
    log = create_df(spark, schema, [("t", "A", "-1", 1, 9), ("t", "B", "-1", 2, 3)])
    order_cols = ["minute"]
    transformers = [
        stages.PurchaseFilter(orderCols=order_cols),
        stages.TransitionCounter(orderCols=order_cols),
    ]
    assert_rows(PipelineModel(transformers).transform(log), [("B", "A", 1)])
    pipeline_stages = stages.build_training_pipeline(orderCols=order_cols).getStages()[
        :2
    ]
    assert_rows(PipelineModel(pipeline_stages).transform(log), [("B", "A", 1)])


def test_pipeline_model_matches_training_job_model(spark, tmp_path):
    log_dir = (
        f"{restore_log_files(spark, get_tables_dir('sf0.001'), str(tmp_path))}/import"
    )
    schema = "transactID string, itemID string, transType string"
    log = LogFolder(spark, log_dir, separator="|", schema=schema).read_in_order()
    export_path = stages.export_fitted_model(
        stages.build_training_pipeline(depth=4).fit(log), f"{tmp_path}/chain"
    )
    train_from_folder(spark, log_dir, f"{tmp_path}/job")
    assert_rows(
        import_model(spark, export_path), import_model(spark, f"{tmp_path}/job")
    )


def test_pipeline_copy_preserves_params_unless_overridden(spark):
    original = stages.build_training_pipeline(markEnding=True, discount=0.9)
    estimator = original.getStages()[-1].setRewards({"B": 3})
    _, counter, _, copied_estimator = original.copy({estimator.depth: 2}).getStages()
    assert counter.getOrDefault("markEnding")
    copied_params = [
        copied_estimator.getOrDefault(name) for name in ("depth", "discount", "rewards")
    ]
    assert copied_params == [2, 0.9, {"B": 3}]
    assert estimator.getOrDefault("depth") == 10
    assert estimator.uid != stages.ActionValueEstimator().uid


def test_pipeline_save_load_and_export_round_trip(spark, log, tmp_path):
    rewards = create_df(spark, REWARDS_SCHEMA, [("C", 4.0)])
    stages.build_training_pipeline(depth=2, rewards=rewards).save(f"{tmp_path}/chain")
    Pipeline.load(f"{tmp_path}/chain").fit(log).save(f"{tmp_path}/fitted")
    fitted = PipelineModel.load(f"{tmp_path}/fitted")
    stages.export_fitted_model(fitted, f"{tmp_path}/csv")
    expected = [("A", "B", 2.0), ("B", "C", 2.0), ("B", "D", 0.5)]
    assert_rows(import_model(spark, f"{tmp_path}/csv"), expected)

    requests = create_df(
        spark, "id int, state string", [(1, "B"), (2, "unknown"), (3, None)]
    )
    assert_rows(
        fitted.stages[-1].transform(requests), [(1, "B", "C", 2.0), (1, "B", "D", 0.5)]
    )
    with pytest.raises(InputError, match="last stage"):
        stages.get_fitted_values(PipelineModel(fitted.stages[:-1]))
