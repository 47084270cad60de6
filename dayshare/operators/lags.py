"""Year-over-year lag features for each series.

Lag ``i`` refers to exactly ``i`` calendar years earlier, with no fallback if that year is missing.
Each lag is a range window within a season, so input that is already partitioned by season needs
no shuffle or self-join, and duplicate keys cannot cause row fan-out.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayshare.functions.windows import partition_window, year_lag_window
from dayshare.keys import SEASON_KEYS, SERIES_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.panel import with_year_and_month
from dayshare.operators.pool import Pool
from dayshare.operators.rollups import PERIOD_STATISTICS, phase_statistics
from dayshare.operators.tasks import spread, compute_partition_count

YEARS_BACK = 3

# About twenty daily rows reduce to one monthly total, so a task can sort the totals for this many input rows.
MONTHLY_LAG_ROWS_PER_TASK = 2_000_000

# collect_list and collect_set drop nulls, so encode null as a value outside the 32-bit integer range.
_UNKNOWN_SENTINEL = 1 << 32


def _with_lags(
    days: DataFrame, match_keys: list[Column], aggregates: dict[str, Column], years: int
) -> DataFrame:
    """Add ``NAME_i``, an aggregate over the rows from ``i`` years earlier with the same season and ``match_keys``."""
    base_window = partition_window(*SEASON_KEYS, *match_keys)
    windows = {lag: year_lag_window(base_window, lag) for lag in range(1, years + 1)}
    return days.withColumns(
        {
            f"{name}_{lag}": column.over(window)
            for lag, window in windows.items()
            for name, column in aggregates.items()
        }
    )


def with_calendar_day_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add ``phase_i``, the phase on the same day of the month ``i`` years earlier."""
    return _with_lags(days, [F.dayofmonth("date")], {"phase": F.max("phase")}, years)


def with_working_day_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add ``phase_wd_i``, the phase on the same working day ``i`` years earlier.

    ``n_nwd_bef`` and ``n_nwd_aft`` are also lagged if present. When a non-working day shares its
    ``wd`` with a working day, the maximum of each column is used.
    """
    nwd_aggregates = {
        name: F.max(name) for name in ("n_nwd_bef", "n_nwd_aft") if name in days.columns
    }
    return _with_lags(
        days, [F.col("wd")], nwd_aggregates | {"phase_wd": F.max("phase")}, years
    )


def with_month_stat_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add ``phase_month_STATISTIC_i``, the phase statistics for the same month ``i`` years earlier."""
    return _with_lags(
        days, [], phase_statistics(PERIOD_STATISTICS, "phase_month"), years
    )


def with_week_stat_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add ``phase_week_STATISTIC_i``, the phase statistics for the same month and ISO week ``i`` years earlier."""
    return _with_lags(
        days,
        [F.weekofyear("date")],
        phase_statistics(PERIOD_STATISTICS, "phase_week"),
        years,
    )


def lag_deviations(years: int = YEARS_BACK) -> dict[str, Column]:
    """Return named columns for each lagged phase's absolute deviation from its monthly and weekly mean and median."""
    suffixes = {"month": "diff", "week": "diff_week"}
    prefixes = {"wd": "phase_wd", "day": "phase"}
    return {
        f"phase_{lag_type}_{stat}_{suffixes[period]}_{lag}": F.expr(
            f"abs({prefixes[lag_type]}_{lag} - phase_{period}_{stat}_{lag})"
        )
        for lag, period, lag_type, stat in product(
            range(1, years + 1), suffixes, prefixes, ("mean", "median")
        )
    }


def with_phase_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add the day, working-day, month and week lags and their deviations (22 columns per year)."""
    for add_lags in (
        with_calendar_day_lags,
        with_working_day_lags,
        with_month_stat_lags,
        with_week_stat_lags,
    ):
        days = add_lags(days, years)
    return days.withColumns(lag_deviations(years))


def with_zero_lags(days: DataFrame, years: int = YEARS_BACK) -> DataFrame:
    """Add lagged zero-sales features: a flag for the same working day and day counts for the same month and week.

    Each row is looked up in arrays of the lagged month's working days and weeks, whose size is bounded
    by the month's length. This takes one sort per task instead of one per match key.
    """
    is_zero = F.col("phase").eqNullSafe(0)
    wd, week = (
        F.coalesce(column, F.lit(_UNKNOWN_SENTINEL))
        for column in (F.col("wd"), F.weekofyear("date"))
    )
    month_aggregates = {
        "phase_month_is_0": F.sum(is_zero.cast("int")),
        "_wds": F.collect_list(wd),
        "_zero_wds": F.collect_list(F.when(is_zero, wd)),
        "_weeks": F.collect_set(week),
        "_zero_weeks": F.collect_list(F.when(is_zero, week)),
    }

    def working_day_zero_flag(lag: int) -> Column:
        return F.when(
            F.array_contains(f"_wds_{lag}", wd),
            F.array_contains(f"_zero_wds_{lag}", wd).cast("int"),
        )

    def week_zero_count(lag: int) -> Column:
        n_zeros = F.size(f"_zero_weeks_{lag}") - F.size(
            F.array_remove(f"_zero_weeks_{lag}", week)
        )
        return F.when(F.array_contains(f"_weeks_{lag}", week), n_zeros.cast("long"))

    lags = range(1, years + 1)
    lookups = {"phase_is_0": working_day_zero_flag, "phase_week_is_0": week_zero_count}
    lag_columns = {
        f"{name}_{lag}": lookup(lag) for name, lookup in lookups.items() for lag in lags
    }
    temp_columns = [
        f"{name}_{lag}"
        for name in month_aggregates
        if name.startswith("_")
        for lag in lags
    ]
    return (
        _with_lags(days, [], month_aggregates, years)
        .withColumns(lag_columns)
        .drop(*temp_columns)
    )


def with_monthly_lag(
    days: DataFrame, pool: Pool | None = None, months: int = 12
) -> DataFrame:
    """Add ``monthly_lag``, the series' monthly total from ``months`` observed months earlier.

    Months with no rows are skipped, so the lag reaches further back after a gap. Only the monthly
    totals are shuffled, into partitions of bounded size. They are joined back as one map per season
    to avoid reshuffling the daily rows.
    """
    source_df = with_year_and_month((pool or Pool(days)).rows)
    totals = (
        source_df.filter(F.col("date").isNotNull())
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(F.min("monthly").alias("total"))
    )
    totals = spread(
        totals,
        SERIES_KEYS,
        compute_partition_count(source_df, MONTHLY_LAG_ROWS_PER_TASK),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year", "month")
    totals_by_year = (
        totals.withColumn("total", F.lag("total", months).over(series_window))
        .groupBy(*SEASON_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "total"))).alias(
                "_by_year"
            )
        )
    )
    lagged_total = F.col("_by_year")[F.col("year")]
    return days.join(totals_by_year, list(SEASON_KEYS), "left").select(
        *days.columns, lagged_total.alias("monthly_lag")
    )
