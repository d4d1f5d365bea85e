"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, to_date, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch, ignoring daylight saving time."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def week_start(date: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(date), "week")
