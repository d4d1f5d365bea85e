"""Skew-tolerant window functions over ordered groups.

Results match a window partitioned by the group keys, but large groups are sorted in `blocks`.
Order columns sort ascending with nulls first, and null is a valid group key. The input is
evaluated more than once, so it must be deterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    last,
    lead,
    lit,
    max_by,
    rand,
    struct,
    when,
)

from offerpath.operators.blocks import BLOCK, BORROWED, find_split_points
from offerpath.operators.joins import lookup
from offerpath.workspace import materialise

_TIE_BREAK_COL = "_tie_break"
_CARRY_COL = "_carried"
_NEXT_COL = "_next"


def with_successor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Return the distinct ``keys`` and ``order`` rows with the next row's ``value`` as ``name``.

    Takes one shuffle and no materialisation, regardless of group size. Use `OrderedGroups` to
    preserve duplicate rows.
    """
    df = df.select(*keys, *order)
    split_points = find_split_points(df, keys, order)
    if split_points is None:
        df = df.withColumn(BORROWED, lit(False))
        partition_cols = keys
    else:
        df = split_points.assign_overlapping_blocks(df)
        partition_cols = [*keys, BLOCK]
    if partition_cols:
        # Repartition first: the window's own shuffle would also include the derived structs.
        df = df.repartition(*partition_cols)
    sort_key = struct(*order)
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return (
        df.withColumns(
            {name: lead(value).over(window), _NEXT_COL: lead(sort_key).over(window)}
        )
        .where(~F.col(BORROWED) & ~sort_key.eqNullSafe(F.col(_NEXT_COL)))
        .select(*keys, *order, name)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for cumulative window operations. Start with `of`, chain steps, end with `rows`.

    Each step applies a window within each block, then combines it with the carry-over from the
    group's preceding blocks, taken from a summary table with one row per block.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _in_blocks: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        # A random tie-breaker allows split points between equal rows. Materialising the large
        # groups freezes its values, so later steps and retried tasks see the same blocks.
        salted = df.withColumn(_TIE_BREAK_COL, rand())
        total_order = [*order, _TIE_BREAK_COL]
        split_points = find_split_points(salted, keys, total_order)
        if split_points is None:
            return cls(df, keys, order, False)
        split_groups = materialise(split_points.cut_groups(salted))
        combined = split_points.whole_groups(df).unionByName(
            split_groups, allowMissingColumns=True
        )
        return cls(combined, keys, total_order, True)

    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK, _TIE_BREAK_COL)

    def where(self, condition: Column) -> Self:
        """Filter rows; later steps treat the remaining rows as adjacent."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, column: str) -> Self:
        """Add the last non-null value of ``column`` among the group's preceding rows."""
        preceding = self._window().rowsBetween(Window.unboundedPreceding, -1)
        df = self._rows.withColumn(name, last(column, ignorenulls=True).over(preceding))
        if self._in_blocks:
            sort_key = when(F.col(column).isNotNull(), struct(*self._order))
            df = self._carry(df, max_by(column, sort_key), lambda col: last(col, True))
            df = df.withColumn(name, coalesce(name, _CARRY_COL)).drop(_CARRY_COL)
        return replace(self, _rows=df)

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add the group's inclusive cumulative sum of ``amount``, which must not be null."""
        cumulative = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumn(name, F.sum(amount).over(cumulative))
        if self._in_blocks:
            df = self._carry(df, F.sum(amount), F.sum)
            df = df.withColumn(name, F.col(name) + coalesce(_CARRY_COL, lit(0)))
        return replace(self, _rows=df.drop(_CARRY_COL))

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_total(name, lit(1))

    def _window(self) -> WindowSpec:
        partition_cols = [*self._keys, BLOCK] if self._in_blocks else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _carry(
        self, df: DataFrame, block_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add the carry-over: ``combine`` applied to the preceding blocks' ``block_agg`` values."""
        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self._rows.where(F.col(BLOCK).isNotNull())
            .groupBy(*self._keys, BLOCK)
            .agg(block_agg.alias(_CARRY_COL))
            .withColumn(_CARRY_COL, combine(_CARRY_COL).over(preceding))
        )
        # Safe to broadcast: one row per block of a large group, so at most 2 * MAX_CUTS rows.
        # Materialise it so later steps do not recompute this one.
        return lookup(df, broadcast(materialise(carry_over)), [*self._keys, BLOCK])
