"""Arithmetic on UTC TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, expr, lit, pmod, unix_micros

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return expr(f"INTERVAL {num_seconds:d} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * micros


def floor_micros(micros: Column, period_seconds: int) -> Column:
    """Round epoch microseconds down to the start of a fixed-length period."""
    return micros - pmod(micros, lit(period_seconds * 1_000_000))


def truncate_timestamp(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return from_epoch_micros(floor_micros(epoch_micros(timestamp), period_seconds))


def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return from_epoch_micros(unix_micros(current_timestamp()))
