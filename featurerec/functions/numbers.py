"""Exact integer arithmetic that avoids floating-point rounding errors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_divide(dividend: Column | int, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", F.lit(dividend), F.lit(divisor))


def bit_length(number: Column) -> Column:
    """Return ``1 + floor(log2(number))`` for a positive number, and 1 for zero."""
    return F.length(F.bin(number))


def array_sum_by(array: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Apply ``value_fn`` to each array element and sum the results."""
    return F.aggregate(array, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))
