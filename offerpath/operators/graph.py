"""Cycle detection and connected components on the item graph, both in O(log n) iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from offerpath.functions.draws import random_bits
from offerpath.operators.iteration import SWEEPS_PER_PLAN
from offerpath.operators.joins import lookup
from offerpath.operators.policy import greedy_actions
from offerpath.workspace import materialise, replace_materialised

# Extra hops per pointer-jumping iteration; three quadruple the distance each pointer spans.
_EXTRA_HOPS = 3


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Map ``column`` through ``pointers`` (``item`` to ``target``), keeping unmatched values."""
    next_hops = pointers.select("item", col("target").alias("_onward"))
    joined = lookup(df, next_hops, [(column, "item")])
    return joined.withColumn(column, coalesce("_onward", column)).drop("_onward")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    jumped = pointers
    for _ in range(_EXTRA_HOPS):
        jumped = _follow_pointers(jumped, "target", pointers)
    return jumped


def _find_terminal_items(offers: DataFrame) -> DataFrame:
    """Find each ``item`` on a cycle or at a dead end by pointer jumping until targets converge."""
    pointers = offers
    materialised = None
    n_targets = None
    while True:
        pointers = materialised = replace_materialised(
            materialised, _jump_pointers(pointers)
        )
        targets = pointers.select(col("target").alias("item")).distinct()
        n_targets, prev_n_targets = targets.count(), n_targets
        if n_targets == prev_n_targets:
            return targets


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk by repeatedly appending the walk that starts at its target.

    ``on_loop`` is part of the join key, so a walk leading into a cycle stops at the entry item.
    ``changed`` is true if a walk on a cycle found a smaller item, or if any other walk grew.
    """
    suffix = walks.select(
        "on_loop", "item", struct("target", "steps", "smallest").alias("next")
    )
    progress = when(col("on_loop"), col("smallest")).otherwise(col("target"))
    extended = walks.withColumn("before", progress)
    for _ in range(_EXTRA_HOPS):
        extended = lookup(extended, suffix, ["on_loop", ("target", "item")]).select(
            "item",
            "on_loop",
            "before",
            coalesce("next.target", "target").alias("target"),
            (col("steps") + coalesce("next.steps", lit(0))).alias("steps"),
            least("smallest", "next.smallest").alias("smallest"),
        )
    return extended.withColumn("changed", progress != col("before")).drop("before")


def follow_best_offers(model: DataFrame) -> DataFrame:
    """Follow the greedy policy from each premise until it reaches a cycle or a dead end.

    ``outcome`` is "loop" or "dead_end". ``terminal`` is the cycle's smallest item or the item
    without an offer, and ``n_steps`` counts the offers followed to reach that cycle or item.
    """
    best_actions = greedy_actions(model)
    offers = materialise(
        best_actions.select("premise", "conclusion").toDF("item", "target")
    )
    terminals = _find_terminal_items(offers).withColumn("on_loop", lit(True))
    walks = materialise(
        lookup(offers, terminals, ["item"])
        .fillna(False, "on_loop")
        .withColumns({"steps": lit(1).cast("long"), "smallest": col("item")})
    )
    while True:
        walks = replace_materialised(walks, _extend_walks(walks))
        if walks.where("changed").isEmpty():
            break

    cycle_items = walks.where("on_loop").select(col("item").alias("entry"), "smallest")
    cycle_lengths = cycle_items.groupBy("smallest").agg(
        F.count("*").alias("loop_length")
    )
    entry_points = walks.select(
        col("item").alias("premise"),
        when(col("on_loop"), col("item")).otherwise(col("target")).alias("entry"),
        when(col("on_loop"), 0).otherwise(col("steps")).alias("n_steps"),
    )
    return lookup(
        entry_points, lookup(cycle_items, cycle_lengths, ["smallest"]), ["entry"]
    ).select(
        "premise",
        when(col("smallest").isNull(), "dead_end").otherwise("loop").alias("outcome"),
        coalesce("smallest", "entry").alias("terminal"),
        coalesce("loop_length", lit(0)).alias("loop_length"),
        "n_steps",
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("one", "other")
    non_loops = edges.where(col("one") != col("other"))
    return (
        non_loops.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each item to its leader: itself or a neighbour, whichever has the lowest random key."""
    candidates = [
        struct(random_bits(seed, "leader", end).alias("lot"), col(end).alias("target"))
        for end in ("one", "other")
    ]
    return (
        edges.select(
            explode(array("one", "other")).alias("item"),
            least(*candidates).alias("won"),
        )
        .groupBy("item")
        .agg(F.min("won")["target"].alias("target"))
    )


def group_connected_items(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the connected component of each distinct ``itemid``, with ``pairs`` as undirected edges.

    ``component`` is the component's smallest item and ``component_size`` its number of items.
    Each iteration merges items into randomly chosen leaders, which shrinks the graph by a constant
    factor on average, regardless of topology (randomised contraction).
    """
    edges = pairs.select("antecedent", "consequent").toDF("one", "other")
    mappings = []
    for seed in count():
        edges = replace_materialised(edges, _deduplicate_edges(edges))
        if edges.isEmpty():
            break
        mappings.append(materialise(_jump_pointers(_elect_leaders(edges, seed))))
        edges = _follow_pointers(
            _follow_pointers(edges, "one", mappings[-1]), "other", mappings[-1]
        )

    members = items.select("itemid").distinct().withColumn("leader", col("itemid"))
    for iteration, mapping in enumerate(mappings, start=1):
        members = _follow_pointers(members, "leader", mapping)
        if iteration % SWEEPS_PER_PLAN == 0 or iteration == len(mappings):
            members = materialise(members)
    components = members.groupBy("leader").agg(
        F.min("itemid").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["leader"]).drop("leader")
