"""Fail-fast input validation with actionable error messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType


class InputError(ValueError):
    """Raised when an input table, file or setting is invalid."""


def require_columns(
    schema: StructType, required: Mapping[str, type[DataType]], what: str
) -> None:
    """Raise unless ``schema`` has each required column (case-insensitive) and its expected type."""
    actual_types = {field.name.lower(): field.dataType for field in schema.fields}
    errors = []
    for name, expected in required.items():
        actual = actual_types.get(name.lower())
        if actual is None:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual, expected):
            errors.append(
                f"column {name} is {actual.simpleString()}, not {expected.typeName()}"
            )
    if errors:
        raise InputError(f"Cannot use {what}: {'; '.join(errors)}")


def require_unique(rows: DataFrame, key: str, what: str) -> None:
    """Raise if ``key`` has duplicate values, which would cause join fan-out."""
    duplicate = rows.groupBy(key).count().where(col("count") > 1).first()
    if duplicate:
        raise InputError(
            f"Cannot use {what}: {key} {duplicate[0]!r} is listed {duplicate[1]} times"
        )
