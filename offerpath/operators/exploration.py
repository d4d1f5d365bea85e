"""Epsilon-greedy exploration: occasionally show a random item instead of the greedy one.

All draws are hashes of the seed and the request, so slates are deterministic regardless of
partitioning, batching and retries.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from offerpath.functions.draws import coin, random_index
from offerpath.operators.joins import lookup
from offerpath.workspace import materialise

# Number of hash buckets used to index states. Only the bucket sizes are collected to the driver.
_POOL_BUCKETS = 4096


@dataclass(frozen=True)
class Exploration:
    """Per-slot exploration probability (``rate``) and maximum draw attempts (``tries``)."""

    rate: float = 0.1
    seed: int = 0
    tries: int = 10


DEFAULT_EXPLORATION = Exploration()


class Pool(NamedTuple):
    """Candidate items to sample from: each ``state`` has an ``idx`` from 0 to ``size - 1``."""

    states: DataFrame
    size: int

    def stored(self) -> "Pool":
        """Return the pool with its index materialised for repeated sampling."""
        return Pool(materialise(self.states), self.size)


def build_pool(states: DataFrame) -> Pool:
    """Assign each distinct ``state`` a contiguous index that depends only on the set of states."""
    bucket = pmod(xxhash64("state"), lit(_POOL_BUCKETS)).cast("int").alias("bucket")
    bucketed = materialise(
        states.select("state").dropna().distinct().select("state", bucket)
    )
    sizes = dict(bucketed.groupBy("bucket").count().collect())
    offsets = list(
        accumulate((sizes.get(b, 0) for b in range(_POOL_BUCKETS)), initial=0)
    )
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col("bucket"))
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("state")) - 1
    )
    return Pool(
        bucketed.select("state", (offset + index_in_bucket).alias("idx")), offsets[-1]
    )


def _draw_pool_indices(pool: Pool, settings: Exploration, *key_columns: str) -> Column:
    """Return an array of sampled pool indices for each row, in attempt order."""
    indices = (
        random_index(max(pool.size, 1), settings.seed, f"draw {attempt}", *key_columns)
        for attempt in range(settings.tries)
    )
    return array(*indices).cast("array<bigint>")


def draw_unused_states(
    requests: DataFrame, pool: Pool, settings: Exploration = DEFAULT_EXPLORATION
) -> DataFrame:
    """Sample one pool state per request, as ``drawn``, rejecting those in its ``used_states``.

    ``drawn`` is null if every attempt is rejected. ``n_used`` is the number of pool states in the
    basket, which determines the rejection probability.
    """
    baskets = requests.select("request_id", explode_outer("used_states").alias("state"))
    unused = array_except(_draw_pool_indices(pool, settings, "request_id"), "used")
    sampled_indices = (
        lookup(baskets, pool.states, ["state"])
        .groupBy("request_id")
        .agg(collect_set("idx").alias("used"))
        .select(
            "request_id", F.size("used").alias("n_used"), get(unused, 0).alias("idx")
        )
    )
    sampled_states = lookup(sampled_indices, pool.states, ["idx"])
    return sampled_states.select("request_id", "n_used", col("state").alias("drawn"))


def explore(
    slates: DataFrame, pool: Pool, settings: Exploration = DEFAULT_EXPLORATION
) -> DataFrame:
    """Replace randomly selected slots in greedy slates with items sampled from the pool.

    A sampled item must not be one of the slate's greedy items, but may equal another sampled item
    or the request's state. Returns ``request_id``, ``rank``, ``greedy_item``, the ``item`` to show
    and ``explored``.
    """
    slot_keys = ["request_id", "rank"]
    slots = materialise(slates.select(*slot_keys, col("item").alias("greedy_item")))
    should_explore = coin(settings.rate, settings.seed, "explore", *slot_keys)
    explore_slots = slots.where(should_explore)
    exploit_slots = slots.where(~should_explore)
    attempts = posexplode(_draw_pool_indices(pool, settings, *slot_keys)).alias(
        "attempt", "idx"
    )
    draws = lookup(
        explore_slots.select(*slot_keys, attempts), pool.states, ["idx"], "inner"
    )
    first_valid_draws = (
        lookup(draws, slots, ["request_id", ("state", "greedy_item")], "left_anti")
        .groupBy(*slot_keys)
        .agg(min_by("state", "attempt").alias("drawn"))
    )
    slots_with_draws = explore_slots.join(first_valid_draws, slot_keys, "left")
    return slots_with_draws.unionByName(exploit_slots, allowMissingColumns=True).select(
        *slot_keys,
        "greedy_item",
        coalesce("drawn", "greedy_item").alias("item"),
        col("drawn").isNotNull().alias("explored"),
    )


def with_propensities(
    slots: DataFrame, pool: Pool, settings: Exploration = DEFAULT_EXPLORATION
) -> DataFrame:
    """Add ``propensity``, the probability of each slot's shown item, to the output of `explore`.

    Logging it with the offers enables off-policy evaluation of later models. It is not simply the
    exploration rate, because every draw may be rejected, which becomes more likely as the slate
    covers more of the pool.
    """
    greedy_items = slots.select("request_id", col("greedy_item").alias("state"))
    excluded_counts = (
        lookup(greedy_items, pool.states.select("state"), ["state"], "left_semi")
        .groupBy("request_id")
        .agg(count_distinct("state").alias("taken"))
    )
    n_excluded = coalesce("taken", lit(0))
    p_reject = n_excluded / pool.size if pool.size else lit(1.0)
    p_replace = min(max(settings.rate, 0.0), 1.0) * (
        1 - F.pow(p_reject, max(settings.tries, 0))
    )
    propensity = when(col("explored"), p_replace / (pool.size - n_excluded)).otherwise(
        1 - p_replace
    )
    joined = slots.join(excluded_counts, "request_id", "left")
    return joined.select(*slots.columns, propensity.alias("propensity"))
