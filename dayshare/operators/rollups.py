"""Phase aggregations by series-month, week within a series-month, and season."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.keys import SEASON_KEYS, SERIES_MONTH_KEYS

# Statistics computed for a single month or week, and over all prior years, respectively.
PERIOD_STATISTICS = ("mean", "median", "std", "min", "max")
PAST_STATISTICS = ("mean", "std", "max", "median", "count")

_AGGREGATES = {
    "mean": F.avg,
    "median": lambda value: F.percentile(value, 0.5),
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def phase_statistics(stat_names: Iterable[str], prefix: str) -> dict[str, Column]:
    """Return aggregates of the non-null phases, keyed by ``PREFIX_NAME``, for use over a group or window.

    The median collects all of a group's phases in one task, so the group size must be bounded.
    """
    return {f"{prefix}_{name}": _AGGREGATES[name]("phase") for name in stat_names}


def zero_days() -> Column:
    """Count the days with zero sales, excluding those with a null phase."""
    return F.count_if(F.col("phase") == 0)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def month_rollup(days: DataFrame) -> DataFrame:
    """Aggregate by series-month, using the minimum monthly total if its days have conflicting values."""
    return days.groupBy(*SERIES_MONTH_KEYS).agg(
        F.count("*").alias("n_days"),
        zero_days().alias("zero_days"),
        F.min("monthly").alias("monthly"),
        *alias_columns(phase_statistics(PERIOD_STATISTICS, "phase")),
    )


def week_rollup(days: DataFrame) -> DataFrame:
    """Aggregate by ISO week within each series-month. A week that spans two months produces two rows."""
    return days.groupBy(*SERIES_MONTH_KEYS, F.weekofyear("date").alias("week")).agg(
        F.count("*").alias("n_days"),
        zero_days().alias("zero_days"),
        *alias_columns(phase_statistics(PERIOD_STATISTICS, "phase")),
    )


def season_rollup(days: DataFrame) -> DataFrame:
    """Aggregate by season across all input years, producing the prior-year statistics for the following year."""
    return days.groupBy(*SEASON_KEYS).agg(
        *alias_columns(phase_statistics(PAST_STATISTICS, "phase_bcm"))
    )
