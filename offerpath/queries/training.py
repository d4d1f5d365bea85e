"""Queries that run the training jobs on the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerpath.operators.policy import top_actions
from offerpath.plans import training
from offerpath.plans.handover import ModelExporter
from offerpath.plans.resumable import ResumableFit
from offerpath.plans.stages import get_fitted_values, build_training_pipeline
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import restore_log_files
from offerpath.sources.catalog import load_table
from offerpath.sources.models import export_model, import_model
from offerpath.sources.orders import list_prices_as_rewards, order_lines_as_log
from offerpath.workspace import materialise, new_job_folder


def train_from_log_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the point-of-sale logs in the import folder and return the exported model."""
    job_folder = new_job_folder(spark, "train-from-folder")
    logs_path = restore_log_files(spark, sf_dir, job_folder)
    training.train_from_folder(spark, f"{logs_path}/import", f"{job_folder}/model")
    return import_model(spark, f"{job_folder}/model")


def _folder_model_sql(folder: str) -> str:
    return f"""
WITH {sql.log_files_cte(folder)},
translog AS (
    SELECT *, fields[1] AS transactid, fields[2] AS itemid, fields[3] AS transtype
    FROM file_lines WHERE record_no > 0),
{sql.PURCHASES}, {sql.counts(order="file_name, line_no")}, {sql.shares_cte()},
{sql.NO_REWARDS}, {sql.values(4)}
SELECT * FROM model"""


TRAIN_FROM_LOG_FOLDER_SQL = _folder_model_sql("import")


def train_chain_replace_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one pipeline on two log folders in turn and snapshot the model export after each run."""
    job_folder = new_job_folder(spark, "model-handover")
    logs_path = restore_log_files(spark, sf_dir, job_folder)
    exporter = ModelExporter(
        spark,
        build_training_pipeline(orderCols=["seq"], depth=4),
        f"{job_folder}/model",
    )

    def train_and_snapshot(run_no: int, import_folder: str) -> DataFrame:
        exporter.train(f"{logs_path}/{import_folder}")
        return exporter.snapshot().select(lit(run_no).alias("run_no"), "*")

    return train_and_snapshot(1, "import").union(train_and_snapshot(2, "import/run=2"))


TRAIN_CHAIN_REPLACE_EXPORT_SQL = f"""
SELECT 1 AS run_no, * FROM ({_folder_model_sql("import")})
UNION ALL
SELECT 2, * FROM ({_folder_model_sql("import/run=2")})"""


def train_best_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the top three next offers for each item in the log and return the output table."""
    log = load_table(spark, sf_dir, "translog")
    return training.publish_best_offers(
        log, new_job_folder(spark, "best-offers")
    ).read()


TRAIN_BEST_OFFERS_SQL = f"""
WITH {sql.LOG_MODEL}, {sql.ranked_cte("model")} SELECT * FROM ranked WHERE rank <= 3"""


def train_with_rewards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and export a depth-10 model with item margins as rewards and end-of-basket markers."""
    job_folder = new_job_folder(spark, "train-with-rewards")
    log = load_table(spark, sf_dir, "translog")
    rewards = load_table(spark, sf_dir, "item_rewards")
    training.train_rewarded(
        log, rewards, f"{job_folder}/model", f"{job_folder}/unusable_rewards"
    )
    return import_model(spark, f"{job_folder}/model")


_END_MARKED_SHARES = (
    f"{sql.PURCHASES}, {sql.counts(end=sql.END)}, {sql.shares_cte()}, {sql.REWARDS}"
)

TRAIN_WITH_REWARDS_SQL = (
    f"WITH {_END_MARKED_SHARES}, {sql.values(10)} SELECT * FROM model"
)


def fit_from_counts_resumable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the stored counts in two runs: stop at depth 6, then resume from the checkpoint."""
    job_folder = new_job_folder(spark, "resumable-fit")
    counts = load_table(spark, sf_dir, "past_counts")
    ResumableFit(spark, job_folder).run(counts, stop_at_depth=6)
    resumed_fit = ResumableFit(spark, job_folder)
    resumed_fit.run(counts)
    return resumed_fit.model.read()


FIT_FROM_COUNTS_RESUMABLE_SQL = f"""
WITH {sql.stored()}, {sql.shares_cte("stored")}, {sql.NO_REWARDS}, {sql.values(10)}
SELECT * FROM model"""


def refit_copied_stage_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the four-stage pipeline and a copy of it with a lower depth and default reward."""
    log = load_table(spark, sf_dir, "translog")
    rewards = load_table(spark, sf_dir, "item_rewards")
    original_pipeline = build_training_pipeline(
        markEnding=True, discount=0.9, depth=4, rewards=rewards
    )
    estimator = original_pipeline.getStages()[-1]
    copied_pipeline = original_pipeline.copy(
        {estimator.depth: 2, estimator.defaultReward: 0.0}
    )
    original_values, copy_values = (
        get_fitted_values(pipeline.fit(log)).select(lit(variant).alias("variant"), "*")
        for variant, pipeline in (
            ("original", original_pipeline),
            ("copy", copied_pipeline),
        )
    )
    return original_values.union(copy_values)


REFIT_COPIED_STAGE_CHAIN_SQL = f"""
WITH {_END_MARKED_SHARES}
SELECT 'original' AS variant, * FROM (WITH {sql.values(4, 0.9)} FROM model)
UNION ALL
SELECT 'copy', * FROM (WITH {sql.values(2, 0.9, default_reward=0)} FROM model)"""


def train_from_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on order lines with list prices as rewards; return each part's top three next parts."""
    log = order_lines_as_log(load_table(spark, sf_dir, "lineitem"))
    rewards = list_prices_as_rewards(load_table(spark, sf_dir, "part"))
    return top_actions(training.fit_log(log, rewards), 3)


TRAIN_FROM_ORDER_LINES_SQL = f"""
WITH purchases AS (
    SELECT l_orderkey AS transactid, l_partkey::VARCHAR AS itemid, l_linenumber
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_returnflag IS DISTINCT FROM 'R'),
rewards AS (
    SELECT p_partkey::VARCHAR AS state, p_retailprice AS reward FROM part WHERE isfinite(reward)),
{sql.counts(order="l_linenumber NULLS FIRST")}, {sql.shares_cte()}, {sql.values(4)},
{sql.ranked_cte("model")}
SELECT * FROM ranked WHERE rank <= 3"""


def train_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and store a separate model for each sales channel in a single run."""
    log = load_table(spark, sf_dir, "translog")
    return training.publish_channel_models(
        log, new_job_folder(spark, "channel-models")
    ).read()


TRAIN_PER_CHANNEL_SQL = f"""
WITH {sql.PURCHASES}, {sql.counts(by="channel,")}, {sql.shares_cte(by="channel,")},
{sql.NO_REWARDS}, {sql.values(4, by="channel,")}
SELECT * FROM model"""


def train_rolling_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each period's best offers by retraining weekly on a rolling four-week window."""
    return training.backfill_best_offers(load_table(spark, sf_dir, "translog"))


TRAIN_ROLLING_WEEKS_SQL = f"""
WITH {sql.PURCHASES},
periods AS (
    SELECT *, date_trunc('week', delivered_on)::DATE - unnest([0, 7, 14, 21]) AS period_start
    FROM purchases),
{sql.counts("periods", by="period_start,")}, {sql.shares_cte(by="period_start,")},
{sql.NO_REWARDS}, {sql.values(4, by="period_start,")}
SELECT * FROM model
QUALIFY row_number() OVER (PARTITION BY period_start, premise ORDER BY value DESC, conclusion) = 1
"""


def retrain_with_decayed_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the log plus the 2024 monthly counts, decayed with a one-month half-life."""
    log = load_table(spark, sf_dir, "translog")
    monthly_counts = load_table(spark, sf_dir, "past_counts")
    return training.fit_with_history(
        log, monthly_counts, current_month=date(2025, 1, 1)
    )


RETRAIN_WITH_DECAYED_HISTORY_SQL = f"""
WITH {sql.PURCHASES}, {sql.counts()},
blended AS (
    SELECT antecedent, consequent, sum(frequency) AS frequency
    FROM (
        FROM counts
        UNION ALL
        SELECT antecedent, consequent, frequency * pow(0.5, 13 - month(month_start))
        FROM past_counts
        WHERE frequency > 0 AND year(month_start) = 2024 AND consequent <> {sql.END})
    GROUP BY ALL),
{sql.shares_cte("blended")}, {sql.NO_REWARDS}, {sql.values(4)}
SELECT premise, conclusion, frequency AS weight, value FROM q4"""


def learn_values_from_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn action values from taps on served offers and export them for the serving job."""
    served_offers = load_table(spark, sf_dir, "served_offers")
    model = materialise(
        training.fit_feedback(served_offers, load_table(spark, sf_dir, "item_rewards"))
    )
    export_model(model, new_job_folder(spark, "feedback-model"))
    return model


LEARN_VALUES_FROM_FEEDBACK_SQL = f"""
WITH {sql.OFFERS},
answered AS (SELECT * FROM offers WHERE tapped IS NOT NULL AND item <> state),
shares AS (
    SELECT state AS antecedent, item AS consequent, count(*) AS n_shown,
        (sum(tapped::INT) + 10 * (SELECT avg(tapped::INT) FROM answered)) / (count(*) + 10)
            AS probability
    FROM answered GROUP BY state, item),
{sql.REWARDS}, {sql.values(4)}
SELECT premise, conclusion, n_shown, probability AS tap_rate, value FROM q4"""
