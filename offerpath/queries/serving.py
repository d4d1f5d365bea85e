"""Queries that serve offers and slates from the live model, a release or a newly trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from offerpath.operators import policy, slates
from offerpath.operators.exploration import (
    build_pool,
    draw_unused_states,
    with_propensities,
)
from offerpath.plans.serving import recommend, serve_from_files, serve_greedily
from offerpath.plans.training import fit_log
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import load_purchases, restore_release_files
from offerpath.sources.catalog import load_table
from offerpath.sources.models import export_model
from offerpath.workspace import materialise, new_job_folder


def _load_live_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "model_actions")


def _load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "slate_requests")


def model_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all scored actions for each requested state, with the state's request count."""
    requests_by_state = _load_requests(spark, sf_dir).groupBy("state")
    request_counts = requests_by_state.agg(
        count_distinct("request_id").alias("n_requests")
    )
    return policy.lookup_actions(
        request_counts, _load_live_model(spark, sf_dir)
    ).select(col("state").alias("premise"), "conclusion", "value", "n_requests")


MODEL_LOOKUP_SQL = f"""
WITH {sql.REQUESTS}
SELECT premise, conclusion, value, n_requests
FROM model_actions
JOIN (SELECT state, count(*) AS n_requests FROM requests GROUP BY ALL) ON state = premise
WHERE isfinite(value)"""


def action_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per live model state, with its actions sorted by descending value."""
    return policy.nest_actions(_load_live_model(spark, sf_dir))


ACTION_LISTS_SQL = f"""
WITH {sql.ranked_cte()}
SELECT premise AS state, count(*)::INT AS n_actions,
    list(struct_pack(state := conclusion, value) ORDER BY rank) AS action_values
FROM ranked GROUP BY ALL"""


def action_list_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split action lists into pages of 100, since a popular item's list may exceed store limits."""
    return policy.paginate_actions(_load_live_model(spark, sf_dir), page_size=100)


ACTION_LIST_PAGES_SQL = f"""
WITH {sql.ranked_cte()}
SELECT premise AS state, (rank + 99) // 100 AS page, count(*)::INT AS n_actions,
    list(struct_pack(state := conclusion, value) ORDER BY rank) AS action_values
FROM ranked GROUP BY ALL"""


def state_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exploration pool: the live model's states with contiguous indices."""
    return build_pool(policy.model_states(_load_live_model(spark, sf_dir))).states


def greedy_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The highest-valued action of every state."""
    return policy.greedy_actions(_load_live_model(spark, sf_dir))


GREEDY_ACTION_SQL = (
    f"WITH {sql.ranked_cte()} SELECT * EXCLUDE (rank) FROM ranked WHERE rank = 1"
)


def top_k_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 actions for each state."""
    return policy.top_actions(_load_live_model(spark, sf_dir), 10)


TOP_K_ACTIONS_SQL = f"WITH {sql.ranked_cte()} SELECT * FROM ranked WHERE rank <= 10"


def random_unused_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one live model state per request, excluding states already in the basket."""
    pool = build_pool(policy.model_states(_load_live_model(spark, sf_dir)))
    return draw_unused_states(_load_requests(spark, sf_dir), pool)


def serve_from_model_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve epsilon-greedy slates (epsilon = 0.1) from the release's CSV files."""
    job_folder = new_job_folder(spark, "serve-from-files")
    release_path = restore_release_files(spark, sf_dir, job_folder)
    return serve_from_files(
        _load_requests(spark, sf_dir), release_path, job_folder
    ).read()


def train_export_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the log, export the model to CSV and serve greedy slates from the exported files."""
    job_folder = new_job_folder(spark, "train-export-serve")
    export_model(fit_log(load_table(spark, sf_dir, "translog")), f"{job_folder}/model")
    return serve_greedily(
        _load_requests(spark, sf_dir), f"{job_folder}/model", f"{job_folder}/slates"
    ).read()


TRAIN_EXPORT_SERVE_SQL = f"""
WITH {sql.LOG_MODEL}, {sql.ranked_cte("model")}, {sql.REQUESTS}
SELECT request_id, rank, conclusion AS item, value
FROM requests JOIN ranked ON premise = state AND rank <= amount"""


def explore_from_assortment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build slates that explore all available items, so items unseen in training get exposure."""
    pool = build_pool(
        slates.get_available_items(load_table(spark, sf_dir, "assortment"))
    )
    return recommend(
        _load_requests(spark, sf_dir), _load_live_model(spark, sf_dir), pool=pool
    )


def serve_with_propensities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build epsilon-greedy slates with each item's exact propensity, for off-policy evaluation."""
    model = _load_live_model(spark, sf_dir)
    pool = build_pool(policy.model_states(model))
    slots = materialise(recommend(_load_requests(spark, sf_dir), model, pool=pool))
    return with_propensities(slots, pool)


def serve_unused_on_offer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build slates of the highest-valued items that are available and not already in the basket."""
    available_items = slates.get_available_items(
        load_table(spark, sf_dir, "assortment")
    )
    return slates.build_filtered_slates(
        _load_requests(spark, sf_dir), _load_live_model(spark, sf_dir), available_items
    )


SERVE_UNUSED_ON_OFFER_SQL = f"""
WITH {sql.REQUESTS},
candidates AS (
    SELECT premise, conclusion AS item, max(value) AS value
    FROM model_actions JOIN assortment ON itemid = conclusion
    WHERE isfinite(value) AND on_offer AND premise <> conclusion GROUP BY ALL)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY value DESC, item)::INT AS rank, item, value
FROM requests JOIN candidates ON premise = state
WHERE NOT coalesce(list_contains(used_states, item), false)
QUALIFY rank <= amount"""


def serve_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build greedy slates, falling back to category or overall best sellers for unknown states."""
    return slates.build_slates_with_fallback(
        _load_requests(spark, sf_dir),
        _load_live_model(spark, sf_dir),
        load_table(spark, sf_dir, "assortment"),
        load_purchases(spark, sf_dir),
    )


SERVE_WITH_FALLBACK_SQL = f"""
WITH {sql.REQUESTS}, {sql.ranked_cte()}, {sql.PURCHASES},
sellers AS (
    SELECT itemid, category,
        row_number() OVER (ORDER BY count(*) DESC, itemid)::INT AS overall,
        row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, itemid)::INT AS place
    FROM purchases LEFT JOIN assortment USING (itemid) GROUP BY itemid, category),
strangers AS (
    SELECT request_id, amount,
        if(category IN (SELECT category FROM sellers), category, NULL) AS selling
    FROM requests ANTI JOIN ranked ON premise = state LEFT JOIN assortment ON itemid = state)
SELECT request_id, rank, conclusion AS item, 'model' AS source
FROM requests JOIN ranked ON premise = state AND rank <= amount
UNION ALL
SELECT request_id, place, itemid, 'category'
FROM strangers JOIN sellers ON category = selling AND place <= amount
UNION ALL
SELECT request_id, overall, itemid, 'overall'
FROM strangers JOIN sellers ON overall <= amount WHERE selling IS NULL"""
