"""Phase statistics as of the start of each row's year: mean, standard deviation, maximum, exact median and count.

The row's own year is excluded, so these features can be used for training without target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dayshare.operators import past_stats, sketches
from dayshare.plans.refitting import refresh_season_stats
from dayshare.queries import inputs
from dayshare.sources.workspace import new_folder


def _compute_asof_stats(
    spark: SparkSession, data_dir: str, grouping: past_stats.Grouping
) -> DataFrame:
    panel = inputs.panel(spark, data_dir, *grouping.keys, "phase")
    return inputs.select_added_columns(
        past_stats.with_past_stats(panel.days, grouping, panel), panel
    )


def asof_series_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by series and calendar month."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_SEASON)


def asof_brand_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by brand and calendar month across countries."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_BRAND_MONTH)


def asof_brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by brand."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_BRAND)


def asof_country_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by country and calendar month across brands."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_COUNTRY_MONTH)


def asof_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by country."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_COUNTRY)


def asof_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by weekday across series."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_WEEKDAY)


def asof_working_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by working-day number across series."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_WORKING_DAY)


def asof_working_day_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's statistics over all prior years, grouped by working-day number and month across series."""
    return _compute_asof_stats(spark, data_dir, past_stats.BY_WORKING_DAY_MONTH)


def asof_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median over prior years for each country, weekday and working-day number in a single pass."""
    dimensions = ("country", "dayweek", "wd")
    return sketches.approximate_past_medians(
        inputs.panel(spark, data_dir, *dimensions, "phase").days, dimensions
    )


def asof_stats_yearly_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    close_again: Sequence[int] = (),
) -> DataFrame:
    """Refresh the seasonal statistics table for years that are new, changed or in ``close_again``, and return it."""
    return refresh_season_stats(
        inputs.history(spark, data_dir),
        out or new_folder(spark, "refresh"),
        close_again,
    )
