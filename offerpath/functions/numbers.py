"""Numeric expressions that tolerate dirty values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, when

# A decimal number with optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(col: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports predicate pushdown."""
    # Spark sorts NaN above infinity, so the upper bound excludes it too.
    return (col > float("-inf")) & (col < float("inf"))


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), col)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a finite double, or return null. Unlike a cast, this rejects "1d"."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def true_fraction(flag: Column) -> Column:
    """Aggregate: return the fraction of non-null flags that are true, or null if all are null."""
    return avg(flag.cast("int"))


def sum_or_zero(col: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))
