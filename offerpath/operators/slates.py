"""Build ranked offer slates for batches of requests (``request_id``, ``state``, ``amount``).

Retried requests are exact duplicate rows and are deduplicated. Requests for fewer than one offer,
or for a state with no ranked list, produce no rows. Short lists are never padded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    sequence,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from offerpath.checks import require_columns
from offerpath.operators.joins import JoinKey, lookup
from offerpath.operators.policy import finite_actions, model_states, ranked_actions
from offerpath.operators.ranking import rank_all
from offerpath.workspace import materialise

REQUEST_COLUMNS = {"request_id": DataType, "state": StringType, "amount": IntegralType}


def get_valid_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated requests that ask for at least one offer."""
    require_columns(requests.schema, REQUEST_COLUMNS, "the requests")
    return (
        requests.where(col("amount") >= 1)
        .select(*REQUEST_COLUMNS, *extra_cols)
        .distinct()
    )


def get_available_items(assortment: DataFrame) -> DataFrame:
    """Return the items currently available to offer, in a ``state`` column."""
    return assortment.where("on_offer").select(col("itemid").alias("state"))


def _rank_bucket(rank: Column) -> Column:
    """Return the bucket for a rank. Bucket t covers ranks 2^(t-1) to 2^t - 1."""
    return length(F.bin(rank))


def join_top_ranks(
    requests: DataFrame,
    ranked: DataFrame,
    on: Sequence[JoinKey],
    limit_col: str = "amount",
) -> DataFrame:
    """Join each request to the top N rows of its ranked list, taking N from ``limit_col``.

    The join key includes a rank bucket, so a request matches at most twice the rows it keeps
    rather than a hot item's entire list.
    """
    bucketed_requests = requests.withColumn(
        "_tier", explode(sequence(lit(1), _rank_bucket(col(limit_col))))
    )
    bucketed_ranks = ranked.withColumn("_tier", _rank_bucket(col("rank")))
    joined = lookup(bucketed_requests, bucketed_ranks, [*on, "_tier"], "inner")
    return joined.where(col("rank") <= col(limit_col)).drop("_tier")


def build_greedy_slates(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Build one row per slot (``request_id``, ``rank``, ``item``, ``value``) from `ranked_actions`."""
    slots = join_top_ranks(get_valid_requests(requests), ranked, [("state", "premise")])
    return slots.select("request_id", "rank", col("conclusion").alias("item"), "value")


def _with_skipped_ranks(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Replace each request's basket with ``skipped``, the ranks to exclude from its slate."""
    basket_item = explode(array_distinct("used_states")).alias("item")
    basket_ranks = (
        lookup(
            requests.select("request_id", "state", basket_item),
            ranked,
            ["state", "item"],
            "inner",
        )
        .groupBy("request_id")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    ranks_in_range = F.filter(
        "ranks", lambda rank, index: rank - index <= col("amount")
    )
    skipped = coalesce(ranks_in_range, array().cast("array<int>")).alias("skipped")
    return lookup(requests, basket_ranks, ["request_id"]).select(
        *REQUEST_COLUMNS, skipped
    )


def build_filtered_slates(
    requests: DataFrame, model: DataFrame, allowed: DataFrame
) -> DataFrame:
    """Build slates of distinct ``allowed`` states, excluding ``state`` and ``used_states``.

    Each request's rank limit is extended by the number of basket items skipped in its list.
    """
    offers = finite_actions(model).where(col("premise") != col("conclusion"))
    candidates = (
        lookup(offers, allowed.select("state"), [("conclusion", "state")], "left_semi")
        .groupBy(col("premise").alias("state"), col("conclusion").alias("item"))
        .agg(F.max("value").alias("value"))
    )
    ranked = rank_all(materialise(candidates), ["state"], "value", "item")
    requests_with_skips = _with_skipped_ranks(
        get_valid_requests(requests, "used_states"), ranked
    )
    requests_with_limit = requests_with_skips.withColumn(
        "reach", col("amount").cast("long") + size("skipped")
    )
    rank_offset = size(F.filter("skipped", lambda rank: rank < col("rank")))
    return (
        join_top_ranks(requests_with_limit, ranked, ["state"], "reach")
        .where(~array_contains("skipped", col("rank")))
        .select(
            "request_id", (col("rank") - rank_offset).alias("rank"), "item", "value"
        )
    )


def _build_fallback_lists(model: DataFrame, sales: DataFrame) -> DataFrame:
    """Build all candidate lists of scored items, keyed by ``source`` and ``list``."""

    def select_entries(
        df: DataFrame, source: str, list_key: Column, item_col: str, score_col: str
    ) -> DataFrame:
        entries = df.select(
            lit(source), list_key, item_col, col(score_col).cast("double")
        )
        return entries.toDF("source", "list", "item", "score")

    categorised_sales = sales.where(col("category").isNotNull())
    return (
        select_entries(
            finite_actions(model), "model", col("premise"), "conclusion", "value"
        )
        .union(
            select_entries(
                categorised_sales, "category", col("category"), "itemid", "sold"
            )
        )
        .union(
            select_entries(sales, "overall", lit(None).cast("string"), "itemid", "sold")
        )
    )


def _build_fallback_routes(
    model: DataFrame, sales: DataFrame, categories: DataFrame
) -> DataFrame:
    """Map each ``state`` that has a model or category list to its ``source`` and ``list``."""
    known_states = model_states(model).withColumn("known_state", col("state"))
    categories_with_sales = sales.select("category").dropna().distinct()
    state_categories = lookup(
        categories, categories_with_sales, ["category"], "left_semi"
    ).toDF("state", "category")
    return known_states.join(state_categories, "state", "full").select(
        "state",
        when(col("known_state").isNull(), "category")
        .otherwise("model")
        .alias("source"),
        coalesce("known_state", "category").alias("list"),
    )


def build_slates_with_fallback(
    requests: DataFrame, model: DataFrame, assortment: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build greedy slates, falling back to best sellers for states missing from the model.

    ``source`` identifies the list used: "model", "category" for the best sellers in the state's
    category, or "overall" for the shop-wide best sellers.
    """
    categories = assortment.select("itemid", "category")
    sales_counts = lines.groupBy("itemid").agg(count("*").alias("sold"))
    sales = materialise(lookup(sales_counts, categories, ["itemid"]))
    ranked = rank_all(
        _build_fallback_lists(model, sales), ["source", "list"], "score", "item"
    )
    routed = lookup(
        get_valid_requests(requests),
        _build_fallback_routes(model, sales, categories),
        ["state"],
    )
    slots = join_top_ranks(
        routed.fillna("overall", "source"), ranked, ["source", "list"]
    )
    return slots.select("request_id", "rank", "item", "source")


def count_item_exposures(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Count the greedy slate slots each ``item`` would fill, without building the slates."""
    request_counts = (
        get_valid_requests(requests)
        .groupBy("state", "amount")
        .agg(count("*").alias("asked"))
    )
    return (
        join_top_ranks(request_counts, ranked_actions(model), [("state", "premise")])
        .groupBy(col("conclusion").alias("item"))
        .agg(F.sum("asked").alias("exposures"))
    )
