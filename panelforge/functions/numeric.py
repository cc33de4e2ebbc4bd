"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# A sum below this fraction of the sum of its terms' absolute values is treated as rounding error.
CANCELLATION_TOLERANCE = 1e-13


def is_missing(value: Column) -> Column:
    """Return whether the value is null or NaN."""
    return value.isNull() | isnan(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, treating null as 0."""
    return least(greatest(coalesce(value, lit(0.0)), lit(low)), lit(high))


def relative_delta(value: Column, base: Column, tolerance: float) -> Column:
    """Return ``(value - base) / base``: null if ``base`` is 0, exactly 0 within ``tolerance``."""
    delta = try_divide(value - base, base)
    return when(F.abs(delta) <= tolerance, 0.0).otherwise(delta)


def snap_sum_to_zero(total: Column, magnitude: Column) -> Column:
    """Snap a floating-point sum to 0 when its terms cancel, regardless of summation order."""
    return when(F.abs(total) < magnitude * CANCELLATION_TOLERANCE, 0.0).otherwise(total)


def correlation_from_moments(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute Pearson correlation from centred sums of products; null if either variance is 0."""
    return when((xx > 0) & (yy > 0), clip(xy / (sqrt(xx) * sqrt(yy)), -1.0, 1.0))
