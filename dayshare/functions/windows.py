"""Window specs for partitions whose size is bounded by the calendar."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def partition_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by the given keys.

    The hash of the keys comes first, so the sort compares a single number instead of strings.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def prior_years_window(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to rows from all prior years."""
    return window.orderBy("year").rangeBetween(Window.unboundedPreceding, -1)


def year_lag_window(window: WindowSpec, lag_years: int) -> WindowSpec:
    """Restrict the window frame to rows from exactly ``lag_years`` calendar years earlier."""
    return window.orderBy("year").rangeBetween(-lag_years, -lag_years)
