"""Reference SQL for the calendar, portfolio and parameter features."""

from dayshare.queries.shared_sql import (
    DAY,
    GAMMA,
    GAMMA_LOG,
    HISTORY,
    NORM,
    NORM_LOG,
    PANEL,
)

_CYCLICAL_ENCODINGS = ", ".join(
    f"{trig_func}(2 * pi() * {field} / {period}) AS {field}_{trig_func}"
    for field, period in (("weekday", 7), ("month", 12), ("week", 52), ("day", 31))
    for trig_func in ("sin", "cos")
)
CALENDAR_FEATURES = f"""
    SELECT {DAY}, year, month, quarter(date)::INT AS quarter, day, (isodow(date) - 1)::INT AS weekday, week,
           (weekday IN (5, 6))::INT AS is_weekend, {_CYCLICAL_ENCODINGS}
    FROM {PANEL}"""

_WEEKDAY_COUNTS = ", ".join(
    f"count(DISTINCT date) FILTER (dayweek = {weekday}) AS dayweek_{weekday}"
    for weekday in range(7)
)
WEEKDAY_COUNTS_REPAIR = f"""
    WITH panel AS {PANEL}
    SELECT {DAY}, months.* EXCLUDE (year, month)
    FROM panel JOIN (SELECT year, month, {_WEEKDAY_COUNTS} FROM panel GROUP BY ALL) AS months USING (year, month)"""

RECENCY_SAMPLE_WEIGHT = f"""
    SELECT {DAY}, (capped - min(capped) OVER () + 1) / (max(capped) OVER () - min(capped) OVER () + 1) AS sample_weight
    FROM (SELECT *, least(greatest(year, 0), 2021) AS capped FROM {PANEL})"""

PORTFOLIO_BREADTH = f"""
    SELECT {DAY},
           count(DISTINCT brand) OVER (PARTITION BY country) AS country_nunique_brands,
           count(DISTINCT country) OVER (PARTITION BY brand) AS brand_nunique_countries,
           count(DISTINCT year) OVER (PARTITION BY brand) AS brand_nunique_years
    FROM {PANEL}"""

_CHANNEL_COUNTS = ", ".join(
    f"count(*) FILTER (main_channel = '{channel}') AS country_main_channel_{channel}"
    for channel in ("hospital", "mixed", "pharmacy", "wholesale")
)
COUNTRY_CHANNEL_COUNTS = f"""
    WITH panel AS {PANEL},
    counts AS (SELECT country, {_CHANNEL_COUNTS} FROM panel WHERE main_channel IS NOT NULL GROUP BY country)
    SELECT {DAY}, counts.* EXCLUDE (country) FROM panel LEFT JOIN counts USING (country)"""

_LABEL_ENCODINGS = ", ".join(
    f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
    for name in ("country", "brand", "main_channel", "ther_area")
)
CATEGORY_CODES = f"SELECT {DAY}, {_LABEL_ENCODINGS} FROM {PANEL}"

WORKING_DAY_ZERO_SHARE = f"""
    SELECT {DAY}, wd, nullif(count(*) FILTER (phase = 0) OVER same, 0) / count(phase) OVER same AS wd_phase_0_proportion
    FROM {PANEL} WINDOW same AS (PARTITION BY wd)"""

_GROUP_STATISTICS = ", ".join(
    f"{agg_func}(phase) OVER (PARTITION BY {group_column}) AS phase_{group_column}_{stat_name}"
    for group_column in ("country", "brand", "month", "dayweek", "wd")
    for stat_name, agg_func in (("mean", "avg"), ("max", "max"), ("std", "stddev_samp"))
)
WHOLE_DATA_PHASE_STATS = (
    f"SELECT {DAY}, month, dayweek, wd, phase, {_GROUP_STATISTICS} FROM {HISTORY}"
)

GAMMA_PARAM_FEATURES = f"""
    SELECT {DAY}, alpha_gamma, beta_gamma, mu_gamma FROM {PANEL} LEFT JOIN {GAMMA} USING (brand, country, month)"""

NORM_PARAM_FEATURES = f"""
    SELECT {DAY}, alpha_norm_no_log, beta_norm_no_log FROM {PANEL} LEFT JOIN {NORM} USING (brand, country, month)"""

LOG_PARAM_FEATURES = f"""
    SELECT {DAY}, alpha_gamma_log, beta_gamma_log, mu_gamma_log, alpha_norm_log, beta_norm_log
    FROM {PANEL}
    LEFT JOIN {GAMMA_LOG} USING (brand, country, month)
    LEFT JOIN {NORM_LOG} USING (brand, country, month)"""
