"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerpath.queries import (
    estimates,
    evaluation,
    files,
    graph,
    learning,
    serving,
    streams,
    training,
    transitions,
    upkeep,
    values,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    training,
    serving,
    files,
    transitions,
    values,
    upkeep,
    evaluation,
    streams,
    graph,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def sql_for(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
