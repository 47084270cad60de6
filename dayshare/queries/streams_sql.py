"""Plain SQL equivalents of the streaming jobs' output once all input has been processed."""

from dayshare.queries.shared_sql import (
    CURRENT_VERSIONS,
    DAY,
    HISTORY,
    loss,
    past_statistics,
)

STREAM_FEED_INGEST = f"SELECT {DAY}, feed_id, received_at, phase, monthly, n_versions FROM {CURRENT_VERSIONS}"

STREAM_MONTH_SUM_CHECK = f"""
    SELECT country, brand, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_days,
           count(*) - count(phase) AS null_phases, coalesce(sum(phase), 0) AS phase_sum,
           abs(phase_sum - 1) <= 0.00010001 AS complete
    FROM {CURRENT_VERSIONS} GROUP BY 1, 2, 3, 4"""

STREAM_FORECAST_SCORE = f"""
    SELECT forecast_name, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_rows,
           count({loss()}) AS n_scored, sqrt(avg({loss()})) AS score
    FROM forecasts LEFT JOIN {HISTORY} USING ({DAY}) GROUP BY 1, 2, 3"""

STREAM_HORIZON_FEATURES = f"""
    WITH past AS (SELECT *, year(date) + 1 AS year, day(date) AS day FROM {HISTORY}),
    seasons AS (SELECT country, brand, month, {past_statistics("phase_bcm")} FROM past GROUP BY ALL),
    by_day AS (SELECT country, brand, month, year, day, phase AS phase_1 FROM past),
    by_wd AS (SELECT country, brand, month, year, wd, max(phase) AS phase_wd_1 FROM past GROUP BY ALL)
    SELECT {DAY}, seasons.* EXCLUDE (country, brand, month), phase_1, phase_wd_1
    FROM (SELECT DISTINCT *, year(date) AS year, day(date) AS day FROM phase_horizon)
    LEFT JOIN seasons USING (country, brand, month)
    LEFT JOIN by_day USING (country, brand, month, year, day)
    LEFT JOIN by_wd USING (country, brand, month, year, wd)"""
