"""Tests for the feature table and for individual features against hand-computed values."""

import math
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from dayshare.keys import DAY_KEYS
from dayshare.operators import lags, past_stats
from dayshare.queries import features_sql, lags_sql, past_stats_sql
from dayshare.queries.lags import calendar_day_lags
from dayshare.queries.loading_sql import PANEL_LOAD
from tests.building import make_edge_case_tables, day, make_days_df, write_tables

FEATURE_STATEMENTS = [
    features_sql.CALENDAR_FEATURES,
    features_sql.WEEKDAY_COUNTS_REPAIR,
    features_sql.RECENCY_SAMPLE_WEIGHT,
    features_sql.PORTFOLIO_BREADTH,
    features_sql.COUNTRY_CHANNEL_COUNTS,
    features_sql.GAMMA_PARAM_FEATURES,
    features_sql.NORM_PARAM_FEATURES,
    features_sql.LOG_PARAM_FEATURES,
    lags_sql.MONTHLY_TOTAL_LAG,
    lags_sql.CALENDAR_DAY_LAGS,
    lags_sql.WORKING_DAY_LAGS,
    lags_sql.MONTH_STAT_LAGS,
    lags_sql.WEEK_STAT_LAGS,
    lags_sql.LAG_DEVIATIONS,
    lags_sql.ZERO_PHASE_LAGS,
    past_stats_sql.ASOF_SERIES_MONTH_STATS,
    past_stats_sql.ASOF_BRAND_STATS,
    past_stats_sql.ASOF_BRAND_MONTH_STATS,
    past_stats_sql.ASOF_COUNTRY_STATS,
    past_stats_sql.ASOF_COUNTRY_MONTH_STATS,
    past_stats_sql.ASOF_WEEKDAY_STATS,
    past_stats_sql.ASOF_WORKING_DAY_STATS,
    past_stats_sql.ASOF_WORKING_DAY_MONTH_STATS,
]


def write_with_changed_labels(output_dir, transform) -> str:
    tables = make_edge_case_tables()
    history = [
        row | {name: transform(row, row[name]) for name in ("phase", "monthly")}
        for row in tables["phase_history"]
    ]
    return write_tables(output_dir, **tables | {"phase_history": history})


def collect_by_date(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("date").select(*columns).collect()]


@pytest.mark.parametrize("grouping", [past_stats.BY_SEASON, past_stats.BY_COUNTRY])
def test_past_stats_distinguish_missing_history_from_null_phases(spark, grouping):
    rows = [
        day("2017-01-02", None),
        day("2018-01-02", 0.2),
        day("2019-01-02", 0.4),
        day("2021-01-04", 0.9),
    ]
    assert collect_by_date(
        past_stats.with_past_stats(make_days_df(spark, rows), grouping),
        *grouping.columns
    ) == [
        (None, None, None, None, None),
        (None, None, None, None, 0),
        (0.2, None, 0.2, 0.2, 1),
        pytest.approx((0.3, math.sqrt(0.02), 0.4, 0.3, 2)),
    ]


def test_rows_with_null_group_key_are_kept_with_null_stats(spark):
    days_df = make_days_df(
        spark, [day("2019-01-02", wd=None), day("2020-01-02", wd=None)]
    )
    assert collect_by_date(
        past_stats.with_past_stats(days_df, past_stats.BY_WORKING_DAY), "phase_wd_count"
    ) == [(None,), (None,)]


def test_calendar_day_lag_is_null_without_exact_date_match(spark):
    rows = [
        day("2016-02-29", 0.1),
        day("2018-02-28", 0.2),
        day("2020-02-28", 0.3),
        day("2020-02-29", 0.4),
    ]
    lagged_df = lags.with_calendar_day_lags(make_days_df(spark, rows), years=4).filter(
        "year = 2020"
    )
    assert collect_by_date(lagged_df, "phase_1", "phase_2", "phase_4") == [
        (None, 0.2, None),
        (None, None, 0.1),
    ]


def test_monthly_lag_counts_observed_months(spark):
    months = [date(2019, 1, 1), *[date(2020, month, 1) for month in range(1, 13)]]
    days_df = make_days_df(
        spark,
        [day(month_start, monthly=float(i)) for i, month_start in enumerate(months, 1)],
    )
    lagged_df = lags.with_monthly_lag(days_df).filter(F.col("monthly_lag").isNotNull())
    assert collect_by_date(lagged_df, *DAY_KEYS, "monthly_lag") == [
        ("X", "A", date(2020, 12, 1), 1.0)
    ]
