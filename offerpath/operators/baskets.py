"""Mine association rules for items frequently bought in the same transaction, in any order.

A *basket* is the set of items in a transaction. A transaction that is never closed contains most
of the catalogue, so enumerating its pairs is infeasible. It is also unnecessary: with a minimum
support of five, the smallest basket containing a frequent pair is not among the four largest
baskets of either item. Candidate generation therefore skips each item's largest baskets, which are
deferred and only checked for the resulting candidate pairs. Counts remain exact.

Pairs far outnumber lines, so baskets and items get numeric IDs to reduce shuffle size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from offerpath.checks import InputError, require_columns
from offerpath.operators.joins import lookup
from offerpath.operators.ranking import rank_top
from offerpath.operators.transitions import line_columns
from offerpath.workspace import materialise, release, replace_materialised


def _build_basket_items(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (``itemid``, ``size``, ``basket``) rows and the total basket count."""
    require_columns(lines.schema, line_columns(), "the purchase lines")
    purchases = materialise(
        lines.select("transactid", "itemid").dropna(subset="itemid").distinct()
    )
    basket_sizes = purchases.groupBy("transactid").agg(count("*").alias("size"))
    baskets = materialise(
        basket_sizes.withColumn("basket", monotonically_increasing_id())
    )
    basket_items = materialise(
        lookup(purchases, baskets, ["transactid"]).drop("transactid")
    )
    n_baskets = baskets.count()
    release(purchases, baskets)
    return basket_items, n_baskets


def _basket_sort_key() -> Column:
    """Return a key that sorts baskets by descending size, then by ID."""
    return struct((-col("size")).alias("negated_size"), "basket")


def _find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items whose support count, ``n_baskets``, is at least ``min_baskets``.

    ``spared`` lists the item's deferred (largest) baskets in ascending order of size.
    ``first_paired`` is the sort key of its largest basket used for candidate generation. The
    numeric ``item`` ID increases with ``first_paired``.
    """
    largest_baskets = (
        rank_top(basket_items, ["itemid"], "size", "basket", min_baskets)
        .groupBy("itemid")
        .agg(sort_array(collect_list(_basket_sort_key()), asc=False).alias("largest"))
    )
    counts = basket_items.groupBy("itemid").agg(count("*").alias("n_baskets"))
    frequent_items = counts.where(col("n_baskets") >= min_baskets).join(
        largest_baskets, "itemid"
    )
    items = materialise(
        frequent_items.select(
            "itemid",
            "n_baskets",
            F.slice("largest.basket", 2, min_baskets - 1).alias("spared"),
            array_max("largest").alias("first_paired"),
        )
    )
    ordered = items.orderBy("first_paired", "itemid")
    return replace_materialised(
        items, ordered.withColumn("item", monotonically_increasing_id())
    )


def _count_pairs(basket_items: DataFrame, chunk_items: int) -> DataFrame:
    """Count co-occurrences (``paired``) per pair of higher (``late``) and lower (``early``) IDs.

    Large baskets are split into chunks so that chunk pairs can be distributed across tasks.
    """
    n_chunks = ceil(col("size") / chunk_items)
    chunk_id = pmod(xxhash64("item"), n_chunks)
    items = collect_list("item").alias("items")
    is_small = col("size") <= chunk_items
    small_baskets = basket_items.where(is_small).groupBy("basket").agg(items)
    large_baskets = basket_items.where(~is_small)
    chunks = large_baskets.groupBy(
        "basket", n_chunks.alias("chunks"), chunk_id.alias("chunk")
    ).agg(items)
    high_ids = sequence("chunk", col("chunks") - 1)
    low_ids = sequence(lit(0), "chunk")
    left = chunks.select("basket", "chunk", explode(high_ids), "items")
    right = chunks.select("basket", explode(low_ids), "chunk", "items")
    join_keys = ["basket", "low", "high"]
    pair_columns = ("one", "other")
    return (
        lookup(
            left.toDF(*join_keys, "ones"),
            right.toDF(*join_keys, "others"),
            join_keys,
            "inner",
        )
        .selectExpr("ones", "others", "low < high AS apart")
        .union(small_baskets.selectExpr("items", "items", "false"))
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .where("apart OR one > other")
        .groupBy(
            greatest(*pair_columns).alias("late"), least(*pair_columns).alias("early")
        )
        .agg(count("*").alias("paired"))
    )


def _add_deferred_counts(
    pairs: DataFrame, items: DataFrame, basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add counts from deferred baskets and keep pairs with ``n_together >= min_baskets``.

    Every uncounted basket containing both items is in the ``late`` item's ``spared`` list. Most
    candidates have a count of one and must appear in all of those baskets to qualify, so checking
    the smallest basket first prunes most of them.
    """
    deferred = items.select(col("item").alias("late"), "spared")
    membership = basket_items.select(
        "basket", col("item").alias("early"), lit(1).alias("held")
    )

    def check_membership(candidates: DataFrame, basket: Column) -> DataFrame:
        probes = lookup(candidates, deferred, ["late"]).select(
            *pairs.columns, basket.alias("basket")
        )
        return lookup(probes, membership, ["basket", "early"])

    remaining_pairs = (
        check_membership(pairs, get("spared", 0))
        .selectExpr("late", "early", "paired + coalesce(held, 0) AS paired")
        .where(col("paired") >= min(2, min_baskets))
    )
    return (
        check_membership(
            remaining_pairs, explode_outer(F.slice("spared", 2, min_baskets))
        )
        .groupBy("late", "early")
        .agg((F.max("paired") + count("held")).alias("n_together"))
        .where(col("n_together") >= min_baskets)
    )


def mine_association_rules(
    lines: DataFrame, min_baskets: int = 5, chunk_items: int = 256
) -> DataFrame:
    """Return rules in both directions for each item pair found in at least ``min_baskets`` baskets.

    ``confidence`` is the fraction of the antecedent's baskets that contain the consequent. ``lift``
    is the confidence divided by the fraction of all baskets that contain the consequent. Each
    basket counts once regardless of size. Lines with a null transaction ID form a single basket,
    and lines with a null item are ignored.
    """
    if min_baskets < 1 or chunk_items < 1:
        raise InputError("min_baskets and chunk_items must be positive")
    basket_items, n_baskets = _build_basket_items(lines)
    items = _find_frequent_items(basket_items, min_baskets)
    is_paired = (_basket_sort_key() >= col("first_paired")).alias("is_paired")
    indexed = lookup(basket_items, items, ["itemid"], "inner")
    basket_items = replace_materialised(
        basket_items, indexed.select("basket", "size", "item", is_paired)
    )
    pairs = _count_pairs(basket_items.where("is_paired"), chunk_items)
    pairs = _add_deferred_counts(pairs, items, basket_items, min_baskets)
    for id_column, side in (("late", "one"), ("early", "other")):
        item_details = items.select("item", struct("itemid", "n_baskets").alias(side))
        pairs = lookup(pairs, item_details, [(id_column, "item")])
    directions = (
        struct(col(antecedent).alias("start"), col(consequent).alias("end"))
        for antecedent, consequent in (("one", "other"), ("other", "one"))
    )
    confidence = col("n_together") / col("start.n_baskets")
    return pairs.select(inline(array(*directions)), "n_together").select(
        col("start.itemid").alias("antecedent"),
        col("end.itemid").alias("consequent"),
        "n_together",
        confidence.alias("confidence"),
        (
            (col("n_together") * float(n_baskets))
            / (col("start.n_baskets").cast("double") * col("end.n_baskets"))
        ).alias("lift"),
    )
