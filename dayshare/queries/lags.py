"""Per-series monthly and weekly rollups, and lag features for each of the previous ``lag_years`` years."""

from pyspark.sql import DataFrame, SparkSession

from dayshare.keys import DAY_KEYS
from dayshare.operators import lags, rollups
from dayshare.queries import inputs


def _lag_column_names(lag_years: int, *prefixes: str) -> list[str]:
    return [f"{prefix}_{lag}" for lag in range(1, lag_years + 1) for prefix in prefixes]


def month_phase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly total, phase statistics and zero-sales days per series-month."""
    return rollups.month_rollup(
        inputs.read_history_days(spark, data_dir, "phase", "monthly")
    )


def week_phase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate phase statistics and zero-sales days per week within each series-month."""
    return rollups.week_rollup(inputs.read_history_days(spark, data_dir, "phase"))


def monthly_total_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, return the series' monthly total lagged by twelve observed months."""
    pool = inputs.panel(spark, data_dir, "monthly")
    return inputs.select_added_columns(lags.with_monthly_lag(pool.days, pool), pool)


def calendar_day_lags(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """For each day, return the series' phase on the same calendar day in prior years."""
    pool = inputs.panel(spark, data_dir, "phase")
    return inputs.select_added_columns(
        lags.with_calendar_day_lags(pool.days, lag_years), pool
    )


def working_day_lags(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """For each day, return the phase and adjacent non-working day counts for the same working day in prior years."""
    days = inputs.panel(spark, data_dir, "wd", "n_nwd_bef", "n_nwd_aft", "phase").days
    columns = _lag_column_names(
        lag_years, "n_nwd_bef", "n_nwd_aft"
    ) + _lag_column_names(lag_years, "phase_wd")
    return lags.with_working_day_lags(days, lag_years).select(*DAY_KEYS, *columns)


def month_stat_lags(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """For each day, return the series' phase statistics for the same month in prior years."""
    pool = inputs.panel(spark, data_dir, "phase")
    return inputs.select_added_columns(
        lags.with_month_stat_lags(pool.days, lag_years), pool
    )


def week_stat_lags(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """For each day, return the series' phase statistics for the same month and week number in prior years."""
    pool = inputs.panel(spark, data_dir, "phase")
    return inputs.select_added_columns(
        lags.with_week_stat_lags(pool.days, lag_years), pool
    )


def lag_deviations(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """Compute the deviation of each lagged daily phase from the typical phase of its month and week."""
    lagged_df = lags.with_phase_lags(
        inputs.panel(spark, data_dir, "wd", "phase").days, lag_years
    )
    return lagged_df.select(*DAY_KEYS, *lags.lag_deviations(lag_years))


def zero_phase_lags(
    spark: SparkSession, data_dir: str, lag_years: int = lags.YEARS_BACK
) -> DataFrame:
    """Return the series' zero-sales flags and frequencies for the matching day, week and month in prior years."""
    lagged_df = lags.with_zero_lags(
        inputs.panel(spark, data_dir, "wd", "phase").days, lag_years
    )
    columns = _lag_column_names(lag_years, "phase_is_0") + _lag_column_names(
        lag_years, "phase_month_is_0", "phase_week_is_0"
    )
    return lagged_df.select(*DAY_KEYS, *columns)
