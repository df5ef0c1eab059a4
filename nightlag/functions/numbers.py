"""Numeric column expressions that use null as the only missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    ceil,
    coalesce,
    floor,
    get,
    lit,
    rint,
    size,
    try_divide,
    when,
)

_EPSILON = 1e-9
_QUANTIZATION_SCALE = 1024.0


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null if the divisor is zero or null."""
    return try_divide(dividend, divisor)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value > threshold``, or false if either is null."""
    return coalesce(value > threshold, lit(False))


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def stable_sum(value: Column) -> Column:
    """Return an aggregate sum of doubles that is numerically stable across row orders.

    The low-order bits of a plain sum vary with row order, and on a constant series the spike rule
    would flag that noise as a spike. To avoid this, each value is split into a multiple of 1/1024,
    which sums exactly, and a residual whose rounding error is negligible.
    """
    quantized = rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    return F.sum(quantized) + F.sum(value - quantized)


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent values at a fractional position; exact when they are equal."""
    return lower + (position - floor(position)) * (upper - lower)


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array without nulls, or null if it is empty."""
    position = (size(values) - 1) * quantile
    lower, upper = (
        get(values, index.cast("int")) for index in (floor(position), ceil(position))
    )
    return interpolate(lower, upper, position)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null doubles, or null if there are none."""
    non_null = array_compact(values)
    return safe_divide(
        aggregate(non_null, lit(0.0), lambda acc, value: acc + value), size(non_null)
    )
