"""Rollups and lag features in plain SQL. Each lag is a join to the aggregates of the lagged year."""

from dayshare.queries.shared_sql import DAY, HISTORY, PANEL

_YEARS = (1, 2, 3)
_FUNCTIONS = {
    "mean": "avg",
    "median": "median",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_STATISTICS = ", ".join(
    f"{function}(phase) AS phase_{name}" for name, function in _FUNCTIONS.items()
)
_GRAINS = {
    "day": "month, day",
    "wd": "month, wd",
    "week": "month, week",
    "month": "month",
}


def _build_lag_sql(grains: list[str], columns: list[str]) -> str:
    """Build a query that joins each day to its aggregates from ``i`` years earlier, aliased as ``GRAIN_i``."""
    aggregate_ctes = [f"""by_{grain} AS (
            SELECT country, brand, year, {_GRAINS[grain]}, {_STATISTICS}, count(*) FILTER (phase = 0) AS zeros,
                   max(n_nwd_bef) AS n_nwd_bef, max(n_nwd_aft) AS n_nwd_aft
            FROM panel GROUP BY ALL)""" for grain in grains]
    joins = [
        f"""LEFT JOIN (SELECT * REPLACE (year + {i} AS year) FROM by_{grain}) AS {grain}_{i}
            USING (country, brand, year, {_GRAINS[grain]})"""
        for grain in grains
        for i in _YEARS
    ]
    return f"""
    WITH panel AS {PANEL}, {", ".join(aggregate_ctes)}
    SELECT {DAY}, {", ".join(columns)} FROM panel {" ".join(joins)}"""


MONTH_PHASE_ROLLUP = f"""
    SELECT country, brand, year(date)::INT AS year, month, count(*) AS n_days,
           count(*) FILTER (phase = 0) AS zero_days, min(monthly) AS monthly, {_STATISTICS}
    FROM {HISTORY} GROUP BY ALL"""

WEEK_PHASE_ROLLUP = f"""
    SELECT country, brand, year(date)::INT AS year, month, week(date)::INT AS week, count(*) AS n_days,
           count(*) FILTER (phase = 0) AS zero_days, {_STATISTICS}
    FROM {HISTORY} GROUP BY ALL"""

MONTHLY_TOTAL_LAG = f"""
    WITH panel AS {PANEL},
    months AS (
        SELECT country, brand, year, month,
               lag(min(monthly), 12) OVER (PARTITION BY country, brand ORDER BY year, month) AS monthly_lag
        FROM panel GROUP BY country, brand, year, month)
    SELECT {DAY}, monthly_lag FROM panel JOIN months USING (country, brand, year, month)"""

CALENDAR_DAY_LAGS = _build_lag_sql(
    ["day"], [f"day_{i}.phase_max AS phase_{i}" for i in _YEARS]
)

WORKING_DAY_LAGS = _build_lag_sql(
    ["wd"],
    [
        f"wd_{i}.{name} AS {name}_{i}"
        for i in _YEARS
        for name in ("n_nwd_bef", "n_nwd_aft")
    ]
    + [f"wd_{i}.phase_max AS phase_wd_{i}" for i in _YEARS],
)

MONTH_STAT_LAGS = _build_lag_sql(
    ["month"],
    [
        f"month_{i}.phase_{name} AS phase_month_{name}_{i}"
        for i in _YEARS
        for name in _FUNCTIONS
    ],
)

WEEK_STAT_LAGS = _build_lag_sql(
    ["week"],
    [
        f"week_{i}.phase_{name} AS phase_week_{name}_{i}"
        for i in _YEARS
        for name in _FUNCTIONS
    ],
)

LAG_DEVIATIONS = _build_lag_sql(
    list(_GRAINS),
    [
        f"abs({lag}_{i}.phase_max - {period}_{i}.phase_{stat}) AS phase_{lag}_{stat}_{suffix}_{i}"
        for i in _YEARS
        for period, suffix in (("month", "diff"), ("week", "diff_week"))
        for lag in ("wd", "day")
        for stat in ("mean", "median")
    ],
)

ZERO_PHASE_LAGS = _build_lag_sql(
    ["wd", "month", "week"],
    [f"(wd_{i}.zeros > 0)::INT AS phase_is_0_{i}" for i in _YEARS]
    + [
        f"{period}_{i}.zeros AS phase_{period}_is_0_{i}"
        for i in _YEARS
        for period in ("month", "week")
    ],
)
