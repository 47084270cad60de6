"""Numeric helpers for scalar columns and small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_log_scale(value: Column) -> Column:
    """Return ln(1 + value), or null if the value is null or at most -1."""
    return F.when(value > -1, F.log1p(value))


def from_log_scale(value: Column) -> Column:
    """Invert :func:`to_log_scale`."""
    return F.expm1(value)


def safe_share(value: Column, total: Column) -> Column:
    """Return value / total, or 0 if either is null or the total is zero."""
    return F.coalesce(F.try_divide(value, total), F.lit(0.0))


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high`` by the fractional part of ``position``."""
    return low + (high - low) * (position - F.floor(position))


def sorted_quantile(sorted_values: Column, quantile: Column | float) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order, or null if it is empty.

    Unlike in Spark's ``percentile``, the requested quantile may vary per row.
    """
    position = (F.size(sorted_values) - 1) * quantile
    low = F.get(sorted_values, F.floor(position).cast("int"))
    high = F.get(sorted_values, F.ceil(position).cast("int"))
    return F.when(F.size(sorted_values) > 0, interpolate(low, high, position))


def array_sum(values: Column) -> Column:
    """Return the sum of an array: 0 if it is empty, null if it contains a null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty or contains a null."""
    return F.try_divide(array_sum(values), F.size(values))


def array_population_std(values: Column) -> Column:
    """Return the population standard deviation of a small array, or null if it is empty or contains a null."""
    mean = array_mean(values)
    return F.sqrt(array_mean(F.transform(values, lambda x: F.pow(x - mean, 2))))


def bin_position(value: Column, low: Column, width: Column, tolerance: float) -> Column:
    """Return a value's offset from ``low`` in bin widths, or 0 if the width is 0.

    A value within ``tolerance`` of a bin edge is snapped to it, so that floating-point error
    does not affect bin assignment. The floor of the result is the index for left-closed bins,
    and the ceiling is the index for right-closed bins.
    """
    position = safe_share(value - low, width)
    nearest_edge = F.rint(position)
    return F.when(
        F.abs(value - (low + nearest_edge * width)) <= tolerance, nearest_edge
    ).otherwise(position)
