"""Iterative graph computation: each sweep joins edges to one row per state and aggregates."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from offerpath.operators.blocks import has_skewed_groups
from offerpath.operators.joins import lookup
from offerpath.workspace import replace_materialised

# Sweeps in one query plan reuse a single shuffle of the edges; longer plans are slow to optimise.
SWEEPS_PER_PLAN = 5

_NON_NULL_COLUMNS = ("antecedent", "consequent", "gain")


class Edges:
    """A materialised edge list (``antecedent``, ``consequent``) prepared for repeated joins.

    ``end`` is the endpoint used as the join key; columns in ``by`` identify independent graphs.
    With ``few_groups``, those columns are left out of the shuffle key, so an item's edges from all
    graphs are co-located.
    """

    def __init__(
        self,
        edges: DataFrame,
        end: str = "consequent",
        by: Sequence[str] = (),
        few_groups: bool = False,
    ):
        # Filter nulls up front. Otherwise Spark infers different filters for different sweeps,
        # which prevents shuffle reuse.
        not_null = (
            f"`{name}` IS NOT NULL"
            for name in _NON_NULL_COLUMNS
            if name in edges.columns
        )
        self.rows = edges.where(" AND ".join(not_null))
        self.by = list(by)
        self._end = end
        self._unshuffled = self.by if few_groups else []
        self._groups = (
            self.rows.select(*by).distinct().collect() if self._unshuffled else []
        )
        self._balanced = not by and not has_skewed_groups(edges, [end])

    def with_states(self, states: DataFrame | None) -> DataFrame:
        """Left-join ``states`` to the edges, matching ``state`` to the ``end`` column."""
        if states is None:
            return self.rows
        if not self._balanced:
            join_keys = [*self.by, (self._end, "state")]
            return lookup(self.rows, states, join_keys, unshuffled=self._unshuffled)
        # With no skewed keys, a plain join can reuse the partitioning of the previous sweep's
        # aggregation, so each sweep runs as a single stage.
        join_condition = expr(f"{self._end} = state")
        return self.rows.join(states, join_condition, "left").drop("state")

    def highest(
        self, joined_edges: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Return the maximum of each value over the outgoing edges, per graph and ``state``."""
        state = col("antecedent").alias("state")
        if not self._groups:
            maxima = (F.max(value).alias(name) for name, value in values.items())
            return joined_edges.groupBy(*self.by, state).agg(*maxima)
        # Pivot the graphs into columns so each state's maxima are shuffled as a single row.
        maxima, structs = [], []
        for index, group in enumerate(self._groups):
            keys = {
                key: lit(group[key]).cast(self.rows.schema[key].dataType)
                for key in self.by
            }
            in_group = reduce(
                and_, (col(key).eqNullSafe(value) for key, value in keys.items())
            )
            maxima += [
                F.max(when(in_group, v)).alias(f"{n}_{index}")
                for n, v in values.items()
            ]
            fields = keys | {name: col(f"{name}_{index}") for name in values}
            structs.append(
                struct(*(value.alias(name) for name, value in fields.items()))
            )
        pivoted = joined_edges.groupBy(state).agg(*maxima)
        return pivoted.select("state", inline(array(*structs))).where(
            coalesce(*values).isNotNull()
        )


def repeat(
    sweep: Callable[[DataFrame], DataFrame], states: DataFrame, n_sweeps: int
) -> DataFrame:
    """Apply ``sweep`` to ``states`` ``n_sweeps`` times. It must read its input only once."""
    materialised = None
    for iteration in range(n_sweeps):
        if iteration and iteration % SWEEPS_PER_PLAN == 0:
            states = materialised = replace_materialised(materialised, states)
        states = sweep(states)
    return states
