"""Queries that derive transition pairs, counts and probabilities from the log and stored counts."""

from pyspark.sql import DataFrame, SparkSession

from offerpath.operators import baskets, transactions, transitions
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import load_purchases, load_stored_probabilities
from offerpath.sources.catalog import load_table
from offerpath.sources.tables import Table
from offerpath.workspace import new_job_folder, scratch_scope


def filter_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchase lines used for training, excluding service items."""
    return load_purchases(spark, sf_dir).select("transactid", "itemid", "seq")


FILTER_TRANSACTIONS_SQL = (
    f"WITH {sql.PURCHASES} SELECT transactid, itemid, seq FROM purchases"
)


def consecutive_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return consecutive purchase pairs and their positions within each transaction."""
    return transitions.neighbour_pairs(load_purchases(spark, sf_dir))


CONSECUTIVE_PAIRS_SQL = f"""
WITH {sql.PURCHASES}
SELECT transactid, row_number() OVER lines AS pair_no, itemid AS antecedent,
    lead(itemid) OVER lines AS consequent
FROM purchases
WINDOW lines AS (PARTITION BY transactid ORDER BY seq, itemid)
QUALIFY consequent IS NOT NULL"""


def transition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each item is purchased directly after another."""
    return transitions.count_transitions(load_purchases(spark, sf_dir))


TRANSITION_COUNTS_SQL = f"WITH {sql.PURCHASES}, {sql.counts()} SELECT * FROM counts"


def end_marked_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transitions, including those from each transaction's last item to the end marker."""
    return transitions.count_transitions(
        load_purchases(spark, sf_dir), mark_ending=True
    )


END_MARKED_COUNTS_SQL = (
    f"WITH {sql.PURCHASES}, {sql.counts(end=sql.END)} SELECT * FROM counts"
)


def antecedent_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's outgoing frequency, successor count and entropy from stored counts."""
    counts = transitions.sum_counts(
        load_table(spark, sf_dir, "past_counts"), keep_voided=True
    )
    return transitions.compute_outgoing_totals(counts)


ANTECEDENT_TOTALS_SQL = f"""
WITH {sql.stored("frequency >= 0")}, {sql.shares_cte("stored")}
SELECT antecedent, sum(frequency)::BIGINT AS antecedent_frequency,
    count(*) FILTER (frequency > 0) AS n_successors,
    sum(-probability * log2(nullif(probability, 0))) AS entropy_bits
FROM shares GROUP BY ALL"""


def transition_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute next-item probabilities; items with only voided (zero) counts get null."""
    counts = transitions.sum_counts(
        load_table(spark, sf_dir, "past_counts"), keep_voided=True
    )
    return transitions.with_probabilities(counts).drop("frequency")


TRANSITION_PROBABILITIES_SQL = f"""
WITH {sql.stored("frequency >= 0")}, {sql.shares_cte("stored")}
SELECT antecedent, consequent, probability FROM shares"""


def successor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per state with an array of its successors and their probabilities."""
    return transitions.nest_successors(load_stored_probabilities(spark, sf_dir))


SUCCESSOR_LISTS_SQL = f"""
WITH {sql.STORED_SHARES}
SELECT antecedent AS state, count(*)::INT AS n_successors,
    list(struct_pack(state := consequent, probability) ORDER BY consequent) AS probabilities
FROM shares GROUP BY ALL"""


def second_order_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute next-item probabilities conditioned on the last two distinct items."""
    triple_counts = transitions.count_triples(load_purchases(spark, sf_dir))
    return transitions.with_probabilities(triple_counts, by=["earlier"])


SECOND_ORDER_PROBABILITIES_SQL = f"""
WITH {sql.PURCHASES},
runs AS (
    SELECT * FROM purchases
    WINDOW lines AS (PARTITION BY transactid ORDER BY seq, itemid)
    QUALIFY itemid IS DISTINCT FROM lag(itemid) OVER lines),
triples AS (
    SELECT itemid AS earlier, lead(itemid) OVER lines AS antecedent,
        lead(itemid, 2) OVER lines AS consequent
    FROM runs WINDOW lines AS (PARTITION BY transactid ORDER BY seq, itemid)),
counts AS (SELECT *, count(*) AS frequency FROM triples WHERE consequent IS NOT NULL GROUP BY ALL),
{sql.shares_cte(by="earlier,")}
SELECT * FROM shares"""


def split_idle_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionise transactions on gaps over 30 minutes, then store and summarise the visit log."""
    visit_log = Table(spark, new_job_folder(spark, "visit-log"))
    with scratch_scope(spark):
        visit_lines = transactions.split_into_visits(
            load_purchases(spark, sf_dir).drop("remark")
        )
        visit_log.replace(transactions.visits_as_log(visit_lines))
    return transactions.summarise_visits(visit_log.read())


SPLIT_IDLE_TRANSACTIONS_SQL = f"""
WITH {sql.PURCHASES},
marked AS (
    SELECT *, row_number() OVER lines AS place, lag(itemid) OVER lines AS previous,
        coalesce(ts > lag(ts) OVER lines + INTERVAL 30 MINUTE, true) AS opens
    FROM purchases WHERE ts IS NOT NULL
    WINDOW lines AS (PARTITION BY transactid ORDER BY ts, seq, itemid)),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY transactid ORDER BY place))::BIGINT AS visit_no
    FROM marked)
SELECT transactid, visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_lines,
    count(*) FILTER (NOT opens AND itemid <> previous) AS n_moves,
    arg_min(itemid, place) AS first_item, arg_max(itemid, place) AS last_item
FROM numbered GROUP BY ALL"""


def sample_whole_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of complete transactions for trial training runs."""
    log = load_table(spark, sf_dir, "translog").select(
        "transactid", "itemid", "transtype", "seq"
    )
    return transactions.sample_transactions(log, share=0.1)


def bought_together_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules for item pairs that co-occur in at least five baskets.

    These rules capture offers that next-item counts miss.
    """
    return baskets.mine_association_rules(load_purchases(spark, sf_dir), min_baskets=5)


BOUGHT_TOGETHER_RULES_SQL = f"""
WITH {sql.PURCHASES},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS n
    FROM (SELECT DISTINCT transactid, itemid FROM purchases))
SELECT a.itemid AS antecedent, b.itemid AS consequent, count(*) AS n_together,
    count(*) / a.n AS confidence,
    count(*) * (SELECT count(*) FROM (SELECT DISTINCT transactid FROM contents)) / (a.n * b.n)
        AS lift
FROM contents a JOIN contents b
    ON a.transactid IS NOT DISTINCT FROM b.transactid AND a.itemid <> b.itemid
GROUP BY a.itemid, b.itemid, a.n, b.n HAVING count(*) >= 5"""
