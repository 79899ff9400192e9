"""Rounding and safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, try_divide, when

# Digits beyond this many decimal places are floating-point noise in every published metric.
NOISE_DECIMALS = 9


def round_half_away(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties rounded away from zero.

    Floating-point noise is removed first. A sum that should be 6.25 may evaluate to
    6.249999999999999, depending on task completion order, and must still round the same way.
    """
    return F.round(F.round(value.cast("double"), NOISE_DECIMALS), decimals)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def at_least_one(count: Column) -> Column:
    """Clip a count to a minimum of 1 to avoid division by zero."""
    return greatest(count, lit(1))


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap ``value`` at ``upper_bound``, preserving nulls (``least`` would return the bound)."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one check suffices."""
    return when(F.abs(value) < float("inf"), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, avoiding floating-point precision loss on large values."""
    return call_function("div", dividend, lit(divisor))
