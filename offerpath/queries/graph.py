"""Item graph queries: stationary distribution, cycle detection and connected components."""

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators.chains import stationary_distribution
from offerpath.operators.graph import group_connected_items, follow_best_offers
from offerpath.operators.transitions import (
    count_transitions,
    build_transitions,
    with_probabilities,
)
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import load_purchases
from offerpath.sources.catalog import load_table


def long_run_item_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stationary distribution of the item transition Markov chain."""
    return stationary_distribution(
        with_probabilities(count_transitions(load_purchases(spark, sf_dir)))
    )


LONG_RUN_ITEM_SHARE_SQL = f"""
WITH RECURSIVE {sql.PURCHASES}, {sql.counts()}, {sql.shares_cte()},
walkers AS (
    SELECT DISTINCT 0 AS step, unnest([antecedent, consequent]) AS state, 1e0 AS mass FROM shares
    UNION ALL
    SELECT step + 1, consequent, sum(0.85 * mass * probability)
    FROM walkers JOIN shares ON antecedent = state WHERE step < 220 GROUP BY ALL)
SELECT state, sum(mass) / sum(sum(mass)) OVER () AS share FROM walkers GROUP BY state"""


def greedy_offer_loops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow the live model's best offers from each state until reaching a cycle or a dead end."""
    return follow_best_offers(load_table(spark, sf_dir, "model_actions"))


GREEDY_OFFER_LOOPS_SQL = f"""
WITH RECURSIVE {sql.ranked_cte()}, best AS (SELECT * FROM ranked WHERE rank = 1),
walks AS (
    SELECT premise AS origin, [premise] AS seen, conclusion AS here FROM best
    UNION ALL
    SELECT origin, list_append(seen, here), conclusion
    FROM walks JOIN best ON premise = here WHERE NOT list_contains(seen, here)),
ended AS (
    SELECT *, list_position(seen, here) AS entry FROM walks
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY origin))
SELECT origin AS premise, if(entry IS NULL, 'dead_end', 'loop') AS outcome,
    if(entry IS NULL, here, list_min(seen[entry:])) AS terminal,
    coalesce(len(seen) - entry + 1, 0) AS loop_length, coalesce(entry - 1, len(seen)) AS n_steps
FROM ended"""


def item_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the item graph's connected components. Only exploration can cross between them."""
    purchases = load_purchases(spark, sf_dir)
    return group_connected_items(purchases, build_transitions(purchases))


ITEM_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.PURCHASES}, {sql.counts()},
links AS MATERIALIZED (
    SELECT antecedent, consequent FROM counts UNION SELECT consequent, antecedent FROM counts),
labels(itemid, component) USING KEY (itemid) AS (
    SELECT DISTINCT itemid, itemid FROM purchases
    UNION ALL
    SELECT consequent, min(changed.component)
    FROM labels changed
    JOIN links ON antecedent = changed.itemid
    JOIN recurring.labels known ON known.itemid = consequent
    WHERE changed.component < known.component GROUP BY consequent)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""
