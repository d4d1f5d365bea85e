"""Model evaluation on held-out weeks of the log and on served offers."""

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators import evaluation, feedback, transitions
from offerpath.operators.policy import top_actions
from offerpath.operators.slates import count_item_exposures
from offerpath.operators.values import action_values
from offerpath.plans.training import JOB_SETTINGS, fit_log
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import TEST_START_DATE, load_purchases
from offerpath.sources.catalog import load_table

_STORED_ITEM_MOVES = sql.stored(f"frequency > 0 AND consequent <> {sql.END}")


def _load_item_transition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    past_counts = load_table(spark, sf_dir, "past_counts")
    return transitions.sum_counts(transitions.drop_end_transitions(past_counts))


def transition_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each item's transition drift from the stored counts, to decide when to retrain."""
    current_counts = transitions.count_transitions(load_purchases(spark, sf_dir))
    return evaluation.drift(_load_item_transition_counts(spark, sf_dir), current_counts)


TRANSITION_DRIFT_SQL = f"""
WITH {sql.PURCHASES}, {sql.counts()}, {_STORED_ITEM_MOVES},
pairs AS (
    SELECT antecedent, coalesce(stored.frequency, 0) AS was, coalesce(counts.frequency, 0) AS now,
        (sum(was) OVER item)::BIGINT AS old_moves, (sum(now) OVER item)::BIGINT AS new_moves
    FROM stored FULL JOIN counts USING (antecedent, consequent)
    WINDOW item AS (PARTITION BY antecedent))
SELECT antecedent, old_moves, new_moves, count(*) FILTER (was = 0) AS n_new_successors,
    sum(abs(was / nullif(old_moves, 0) - now / nullif(new_moves, 0))) / 2 AS distance
FROM pairs GROUP BY ALL"""


def compare_retrained_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether retraining on the log would change each state's best offer."""
    retrained = fit_log(load_table(spark, sf_dir, "translog"))
    return evaluation.best_offer_changes(
        load_table(spark, sf_dir, "model_actions"), retrained
    )


COMPARE_RETRAINED_MODEL_SQL = f"""
WITH {sql.LOG_MODEL},
live AS (WITH {sql.ranked_cte()} SELECT premise, conclusion AS live_best FROM ranked WHERE rank = 1),
fresh AS (
    WITH {sql.ranked_cte("model")}
    SELECT premise, conclusion AS new_best, value AS best FROM ranked WHERE rank = 1),
compared AS (SELECT * FROM live FULL JOIN fresh USING (premise))
SELECT c.premise, live_best, new_best,
    CASE WHEN live_best IS NULL THEN 'added' WHEN new_best IS NULL THEN 'removed'
        WHEN live_best = new_best THEN 'same' ELSE 'changed' END AS status,
    best - value AS gain
FROM compared c LEFT JOIN model m ON m.premise = c.premise AND conclusion = live_best"""


def holdout_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top-3 next-item hit rate on held-out weeks, ranked by value and by probability."""
    train_counts, test_counts = evaluation.split_counts(
        load_purchases(spark, sf_dir), TEST_START_DATE
    )
    probabilities = transitions.with_probabilities(train_counts)
    model = action_values(probabilities, settings=JOB_SETTINGS, keep=["probability"])
    by_probability = model.withColumn("value", model["probability"])
    rankers = {
        "value": top_actions(model, 3),
        "probability": top_actions(by_probability, 3),
    }
    return evaluation.hit_rates(rankers, test_counts)


HOLDOUT_HIT_RATE_SQL = f"""
WITH {sql.SPLIT_LOG}, {sql.NO_REWARDS}, {sql.values(4)},
rankers AS (SELECT unnest(['value', 'probability']) AS ranker),
lists AS (
    SELECT ranker, antecedent, consequent, row_number() OVER (
        PARTITION BY ranker, antecedent
        ORDER BY if(ranker = 'value', value, probability) DESC, consequent) AS rank
    FROM q4, rankers QUALIFY rank <= 3)
SELECT ranker, coalesce(sum(frequency), 0)::BIGINT AS n_moves,
    sum(if(antecedent IN (SELECT premise FROM model), frequency, 0))::BIGINT AS n_covered,
    sum(if(rank IS NULL, 0, frequency))::BIGINT AS n_hits, n_hits / nullif(n_moves, 0) AS hit_rate,
    coalesce(sum(frequency / rank), 0) / nullif(n_moves, 0) AS mrr
FROM rankers LEFT JOIN tests ON true LEFT JOIN lists USING (ranker, antecedent, consequent)
GROUP BY ranker"""

_DISCOUNTS = (0.25, 0.5, 1.0)
_DEPTHS = (1, 2, 4, 10)


def tune_discount_and_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a grid search over discount and depth, reporting hits and reward on held-out weeks."""
    train_counts, test_counts = evaluation.split_counts(
        load_purchases(spark, sf_dir), TEST_START_DATE
    )
    probabilities = transitions.with_probabilities(train_counts)
    rewards = load_table(spark, sf_dir, "item_rewards")
    return evaluation.compare_settings(
        probabilities, test_counts, rewards, _DISCOUNTS, _DEPTHS
    )


TUNE_DISCOUNT_AND_DEPTH_SQL = f"WITH {sql.SPLIT_LOG}, {sql.REWARDS} " + " UNION ALL ".join(
    f"""SELECT {discount}::DOUBLE AS discount, {depth} AS depth,
        coalesce(sum(tests.frequency), 0)::BIGINT AS n_hits,
        coalesce(sum(tests.frequency * earns), 0) AS earned
    FROM tests JOIN (
        WITH {sql.values(depth, discount)} SELECT * FROM q{depth}
        QUALIFY row_number() OVER (PARTITION BY premise ORDER BY value DESC, conclusion) = 1
    ) USING (antecedent, consequent)""" for discount in _DISCOUNTS for depth in _DEPTHS
)


def transaction_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each transaction's likelihood under the stored probabilities; anomalies score low."""
    probabilities = transitions.with_probabilities(
        _load_item_transition_counts(spark, sf_dir)
    )
    return evaluation.likelihood(
        transitions.build_transitions(load_purchases(spark, sf_dir)), probabilities
    )


TRANSACTION_LIKELIHOOD_SQL = f"""
WITH {sql.PURCHASES}, {sql.counts()}, {_STORED_ITEM_MOVES}, {sql.shares_cte("stored")}
SELECT transactid, count(*) AS n_moves, count(*) - count(probability) AS n_unseen,
    avg(ln(probability)) AS mean_log_probability
FROM moves LEFT JOIN shares USING (antecedent, consequent) GROUP BY ALL"""


def offer_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute assortment coverage and exposure concentration per category under greedy serving."""
    requests = load_table(spark, sf_dir, "slate_requests")
    exposures = count_item_exposures(
        requests, load_table(spark, sf_dir, "model_actions")
    )
    return evaluation.category_coverage(
        exposures, load_table(spark, sf_dir, "assortment")
    )


OFFER_COVERAGE_SQL = f"""
WITH {sql.REQUESTS}, {sql.ranked_cte()},
shown AS (
    SELECT conclusion AS itemid, count(*) AS times
    FROM requests JOIN ranked ON premise = state AND rank <= amount GROUP BY ALL)
SELECT category, count(*) AS n_items, count(times) AS n_shown,
    coalesce(sum(times), 0)::BIGINT AS n_exposures, max(times) / sum(times) AS top_share
FROM assortment LEFT JOIN shown USING (itemid) GROUP BY ALL"""


def exploration_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the exploration rate (target 10%) and its tap rate cost, per week and slot."""
    return feedback.audit_exploration(load_table(spark, sf_dir, "served_offers"))


EXPLORATION_AUDIT_SQL = f"""
WITH {sql.OFFERS}
SELECT date_trunc('week', shown_at)::DATE AS week_start, slot, count(*) AS n_offers,
    count(*) FILTER (explored) AS n_explored,
    pow(10 * n_explored - n_offers, 2) > 81 * n_offers AS off_target,
    avg(tapped::INT) FILTER (explored) AS explored_tap_rate,
    avg(tapped::INT) FILTER (NOT explored) AS greedy_tap_rate
FROM offers GROUP BY week_start, slot"""


def offer_conversion_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute conversion rates of greedy and explored offers in a 30-minute attribution window."""
    served_offers = load_table(spark, sf_dir, "served_offers")
    return feedback.conversion_rates(served_offers, load_purchases(spark, sf_dir))


OFFER_CONVERSION_RATES_SQL = f"""
WITH {sql.OFFERS}, {sql.PURCHASES},
waits AS (
    SELECT request_id, slot, explored, min(epoch_us(ts) - epoch_us(shown_at)) / 1e6 AS seconds
    FROM offers LEFT JOIN purchases ON {sql.CONVERSION_CONDITION} GROUP BY ALL)
SELECT slot, explored, count(*) AS n_offers, count(seconds) AS n_converted,
    count(seconds) / count(*) AS conversion_rate, avg(seconds) AS mean_seconds
FROM waits GROUP BY ALL"""


def earned_reward_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the rewards of tapped offers per day, using each reward as of the time it was shown."""
    return feedback.daily_earnings(
        load_table(spark, sf_dir, "served_offers"),
        load_table(spark, sf_dir, "item_rewards"),
        load_table(spark, sf_dir, "reward_changes"),
    )


EARNED_REWARD_BY_DAY_SQL = f"""
WITH {sql.OFFERS}, {sql.REWARDS},
taps AS (
    SELECT shown_at, explored, if(change_id IS NULL, r.reward, c.reward) AS in_force
    FROM offers
    LEFT JOIN rewards r ON r.state = item
    LEFT JOIN (FROM reward_changes WHERE coalesce(isfinite(reward), true)) c
        ON c.state = item AND changed_at <= shown_at
    WHERE tapped
    QUALIFY row_number() OVER (
        PARTITION BY request_id, slot ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT shown_at::DATE AS shown_on, explored, count(*) AS n_taps,
    count(*) - count(in_force) AS n_defaulted, sum(coalesce(in_force, 1)) AS earned
FROM taps GROUP BY ALL"""


def off_policy_tap_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the live model's tap rate off-policy, from offers served by a previous model."""
    served_offers = load_table(spark, sf_dir, "served_offers")
    return feedback.estimate_tap_rate(
        served_offers, load_table(spark, sf_dir, "model_actions")
    )


OFF_POLICY_TAP_RATE_SQL = f"""
WITH {sql.OFFERS}, {sql.ranked_cte()},
weighted AS (
    SELECT slot, tapped::INT AS taps, if(rank IS NULL, NULL, 1 / propensity) AS weight
    FROM offers LEFT JOIN ranked ON premise = state AND rank = slot AND conclusion = item
    WHERE tapped IS NOT NULL AND propensity > 0 AND propensity <= 1)
SELECT slot, count(*) AS n_offers, count(weight) AS n_matches, avg(taps) AS logged_rate,
    sum(weight * taps) / sum(weight) AS estimated_rate,
    pow(sum(weight), 2) / sum(weight * weight) AS effective_size
FROM weighted GROUP BY ALL"""
