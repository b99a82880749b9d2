"""Arithmetic that is safe for nulls, NaN, zero divisors and very large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    call_function,
    coalesce,
    greatest,
    lit,
    size,
    try_divide,
)

_INFINITY = float("inf")


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating null. Spark orders NaN above infinity."""
    return F.abs(value) < _INFINITY


def is_finite_array(values: Column | str, length: int) -> Column:
    """Check whether an array has exactly `length` elements, all non-null and finite."""
    # For an absent value, array_contains returns null if and only if the array contains a null.
    no_nulls = array_contains(values, _INFINITY).isNotNull()
    all_finite = is_finite(array_min(values)) & is_finite(array_max(values))
    return coalesce((size(values) == length) & all_finite & no_nulls, lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def widen_count(count: Column) -> Column:
    """Cast a count to decimal(38, 0) so that multiplying two counts cannot overflow."""
    return count.cast("decimal(38, 0)")


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio of counts to the nearest integer, half to even, without floating point.

    Returns 0 for 0 / 0.
    """
    denominator = widen_count(greatest(denominator, lit(1)))
    doubled = widen_count(numerator) * 2
    half_up = call_function("div", doubled + denominator, denominator * 2)
    tie_rounds_down = doubled % (denominator * 4) == denominator
    return half_up - tie_rounds_down.cast("long")
