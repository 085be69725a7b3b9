"""Arithmetic on popularity values that is safe from overflow and division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    try_divide,
    try_subtract,
    when,
)

# Decimal places for reported ratios. Rounding also masks differences caused by summation order.
DECIMAL_PLACES = 6


def exact_sum(column: str) -> Column:
    """Aggregate 64-bit integers into a ``DECIMAL(38, 0)`` sum; null if there are no values.

    Sums each 16-bit chunk of the values as an integer and combines the partial sums once per
    group, which is about twice as fast as summing decimals row by row.
    """
    sum_sql = f"CAST(sum(`{column}` >> 48) AS DECIMAL(38, 0))"
    for shift in (32, 16, 0):
        sum_sql = f"({sum_sql}) * 65536 + sum((`{column}` >> {shift}) & 65535)"
    return expr(sum_sql)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to the nearest integer exactly, with ties away from zero."""
    rounding_offset = when(total < 0, -count).otherwise(count)
    return when(count > 0, call_function("div", total * 2 + rounding_offset, count * 2))


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is zero."""
    return try_divide(total.cast("double"), count)


def difference(value: Column, base: Column) -> Column:
    """Return ``value - base`` as a double, even if the integer result would overflow 64 bits."""
    exact_diff = try_subtract(value, base).cast("double")
    return coalesce(exact_diff, value.cast("double") - base.cast("double"))


def percent_change(start: Column, end: Column) -> Column:
    """Return ``end - start`` as a percentage of the *ending* value, or null if ``end`` is zero."""
    return try_divide(difference(end, start), end) * 100
