"""Queries that compute and analyse value functions from the stored counts and the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerpath.operators import chains, planning, returns, values
from offerpath.plans.reports import report_figures, set_aside
from offerpath.plans.training import JOB_SETTINGS
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import load_purchases, load_stored_probabilities
from offerpath.sources.catalog import load_table
from offerpath.workspace import new_job_folder


def _load_probabilities_and_rewards(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_stored_probabilities(spark, sf_dir), load_table(
        spark, sf_dir, "item_rewards"
    )


def edge_rewards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transition with its target item's raw and probability-weighted reward."""
    return values.with_expected_rewards(
        *_load_probabilities_and_rewards(spark, sf_dir)
    ).select(
        "antecedent",
        "consequent",
        "reward",
        "defaulted",
        col("gain").alias("weighted_reward"),
    )


EDGE_REWARDS_SQL = f"""
WITH {sql.STORED_SHARES}
SELECT antecedent, consequent, coalesce(r.reward, 1) AS reward, r.reward IS NULL AS defaulted,
    probability * coalesce(r.reward, 1) AS weighted_reward
FROM shares LEFT JOIN rewards r ON state = consequent"""


def score_candidate_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score candidate transitions; invalid candidates are reported and get a null value."""
    candidates = load_table(spark, sf_dir, "candidate_moves")
    report_path = new_job_folder(spark, "unscorable-candidates")
    set_aside(
        planning.unscorable_candidates(candidates),
        report_path,
        "candidates cannot be scored",
    )
    scored_candidates = planning.score_candidates(
        candidates, *_load_probabilities_and_rewards(spark, sf_dir)
    )
    return scored_candidates.select("candidate_id", "value")


_BEST_BY_DEPTH = " UNION ALL ".join(
    f"SELECT premise AS state, {9 - n} AS depth, max(value) AS best FROM q{n} GROUP BY ALL"
    for n in range(1, 10)
)

SCORE_CANDIDATE_MOVES_SQL = f"""
WITH {sql.STORED_SHARES}, {sql.values(9)}, ahead AS ({_BEST_BY_DEPTH})
SELECT candidate_id,
    CASE WHEN state IS NOT NULL AND isfinite(probability) AND depth >= 0 THEN if(
        depth >= 10, 0,
        pow(0.5, depth) * (probability * coalesce(reward, 1) + 0.5 * coalesce(best, 0)))
    END AS value
FROM candidate_moves LEFT JOIN rewards USING (state) LEFT JOIN ahead USING (state, depth)"""


def converged_action_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run value iteration to convergence and report the iteration count and final delta."""
    fit_result = values.fit_until_converged(
        *_load_probabilities_and_rewards(spark, sf_dir)
    )
    report_figures(
        fit_result.summary(), new_job_folder(spark, "convergence-report"), "Converged"
    )
    return fit_result.model


CONVERGED_ACTION_VALUES_SQL = f"""
WITH RECURSIVE {sql.STORED_SHARES}, {sql.values(1)},
ahead AS (
    SELECT 1 AS depth, premise AS state, max(gain) AS best FROM edges GROUP BY ALL
    UNION ALL
    SELECT (SELECT max(depth) + 1 FROM ahead), premise, max(gain + 0.5 * coalesce(best, 0))
    FROM edges LEFT JOIN ahead ON state = conclusion
    WHERE (SELECT max(depth) FROM ahead) < 64 GROUP BY premise)
SELECT premise, conclusion, gain + 0.5 * coalesce(best, 0) AS value
FROM edges LEFT JOIN (FROM ahead WHERE depth = 64) ON state = conclusion"""


def best_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each state's optimal four-step offer path, with each step's value contribution."""
    return planning.trace_best_paths(
        *_load_probabilities_and_rewards(spark, sf_dir), JOB_SETTINGS
    )


_BEST_MOVE_BY_STEP = " UNION ALL ".join(
    f"""SELECT {5 - n} AS step, premise, conclusion, gain FROM q{n}
    QUALIFY row_number() OVER (PARTITION BY premise ORDER BY value DESC, conclusion) = 1"""
    for n in range(1, 5)
)

BEST_PATHS_SQL = f"""
WITH RECURSIVE {sql.STORED_SHARES}, {sql.values(4)}, choices AS ({_BEST_MOVE_BY_STEP}),
paths AS (
    SELECT premise AS start_state, step, conclusion AS item, gain AS contribution
    FROM choices WHERE step = 1
    UNION ALL
    SELECT start_state, c.step, conclusion, pow(0.5, p.step) * gain
    FROM paths p JOIN choices c ON premise = item AND c.step = p.step + 1)
SELECT * FROM paths"""


def best_offer_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For depths 1 to 10, count the states whose best offer matches the one at depth 10."""
    return planning.offer_stability(*_load_probabilities_and_rewards(spark, sf_dir))


_BEST_OFFER_BY_DEPTH = " UNION ALL ".join(
    f"""SELECT {n} AS depth, premise, first(conclusion ORDER BY value DESC, conclusion) AS offer
    FROM q{n} GROUP BY ALL"""
    for n in range(1, 11)
)

BEST_OFFER_STABILITY_SQL = f"""
WITH {sql.STORED_SHARES}, {sql.values(10)}, best AS ({_BEST_OFFER_BY_DEPTH})
SELECT best.depth, count(*) AS n_states, count(*) FILTER (best.offer = deepest.offer) AS n_settled
FROM best JOIN (FROM best WHERE depth = 10) deepest USING (premise) GROUP BY ALL"""


def expected_state_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state's expected discounted return without recommendations, as a baseline."""
    return chains.expected_values(*_load_probabilities_and_rewards(spark, sf_dir))


_EXPECTED_VALUE_LEVELS = ",".join(
    f"""v{n} AS MATERIALIZED (
        SELECT premise AS state, sum(probability * (earns + 0.5 * coalesce(value, 0))) AS value
        FROM edges LEFT JOIN v{n - 1} ON state = conclusion GROUP BY premise)"""
    for n in range(1, 11)
)

EXPECTED_STATE_VALUES_SQL = f"""
WITH {sql.STORED_SHARES}, {sql.values(1)},
v0 AS (SELECT DISTINCT unnest([premise, conclusion]) AS state, 0e0 AS value FROM edges),
{_EXPECTED_VALUE_LEVELS}
SELECT state, coalesce(v10.value, 0) AS value FROM v0 LEFT JOIN v10 USING (state)"""


def expected_remaining_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state's end-of-basket probability and expected remaining items over 10 steps."""
    return chains.remaining_items(load_stored_probabilities(spark, sf_dir))


_OUTLOOK_LEVELS = ",".join(
    f"""o{n} AS MATERIALIZED (
        SELECT antecedent AS state, sum(probability * coalesce(end_chance, 1)) AS end_chance,
            sum(probability * ((consequent <> {sql.END})::INT + coalesce(expected_items, 0)))
                AS expected_items
        FROM shares LEFT JOIN o{n - 1} ON state = consequent GROUP BY antecedent)"""
    for n in range(1, 11)
)

EXPECTED_REMAINING_ITEMS_SQL = f"""
WITH {sql.stored(f"frequency > 0 AND antecedent <> {sql.END}")}, {sql.shares_cte("stored")},
o0 AS (SELECT DISTINCT antecedent AS state, 0e0 AS end_chance, 0e0 AS expected_items FROM shares),
{_OUTLOOK_LEVELS}
SELECT * FROM o10"""


def observed_action_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean observed discounted return and its standard error per logged transition."""
    rewards = load_table(spark, sf_dir, "item_rewards")
    return returns.compute_observed_returns(load_purchases(spark, sf_dir), rewards)


_TEN_MOVES_AHEAD = " + ".join(
    f"pow(0.5, {k}) * lead(earns, {k}, 0) OVER later" for k in range(10)
)

OBSERVED_ACTION_RETURNS_SQL = f"""
WITH {sql.PURCHASES}, {sql.REWARDS},
moves AS (
    SELECT transactid, seq, itemid AS conclusion, coalesce(reward, 1) AS earns,
        lag(itemid) OVER (PARTITION BY transactid ORDER BY seq, itemid) AS premise
    FROM purchases LEFT JOIN rewards ON state = itemid QUALIFY premise <> conclusion),
followed AS (
    SELECT premise, conclusion, {_TEN_MOVES_AHEAD} AS earned
    FROM moves WINDOW later AS (PARTITION BY transactid ORDER BY seq, conclusion))
SELECT premise, conclusion, count(*) AS n_moves, avg(earned) AS value,
    stddev_samp(earned) / sqrt(count(*)) AS std_error
FROM followed GROUP BY ALL"""
