"""The null-safe equi-join shared by the operators, written to allow skew join optimisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

JoinKey = str | tuple[str, str]


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[JoinKey],
    how: str = "left",
    *,
    unshuffled: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``df`` using null-safe equality.

    A join key is a shared column name or a pair (name in ``df``, name in ``table``).

    ``df`` may be arbitrarily skewed. Spark broadcasts ``table`` if its measured size is small, and
    otherwise splits the hot key's partition with a skew join. A skew join requires both sides to
    come directly from a shuffle, but with a plain ``=`` Spark skips the shuffle for a table just
    grouped by the same key. The null-safe comparison forces that shuffle. For the same reason, two
    tables that share a key should be joined to each other first and looked up once.

    Keys also listed in ``unshuffled`` are left out of the shuffle key. Rows that differ only in
    those keys stay adjacent and compress well. Each row is then compared with every value of those
    keys, so they should have low cardinality.
    """

    def null_safe_eq(left: str, right: str) -> str:
        if left in unshuffled:
            return f"coalesce(`{left}` = {right}, `{left}` IS NULL AND {right} IS NULL)"
        return f"`{left}` <=> {right}"

    pairs = [(key, key) if isinstance(key, str) else key for key in on]
    aliases = {right: f"_key{index}" for index, (_, right) in enumerate(pairs)}
    condition = expr(
        " AND ".join(null_safe_eq(left, aliases[right]) for left, right in pairs)
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
