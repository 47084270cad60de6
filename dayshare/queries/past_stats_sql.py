"""As-of statistics over prior years, in plain SQL."""

from dayshare.queries.shared_sql import DAY, HISTORY, PANEL, past_statistics


def _build_asof_stats_sql(prefix: str, keys: str) -> str:
    return f"""
    WITH panel AS {PANEL},
    stats AS (
        SELECT {keys}, present.year, {past_statistics(prefix)}
        FROM (SELECT DISTINCT {keys}, year FROM panel) AS present JOIN panel AS past USING ({keys})
        WHERE past.year < present.year
        GROUP BY ALL)
    SELECT {DAY}, stats.* EXCLUDE ({keys}, year) FROM panel LEFT JOIN stats USING ({keys}, year)"""


ASOF_SERIES_MONTH_STATS = _build_asof_stats_sql("phase_bcm", "country, brand, month")
ASOF_BRAND_MONTH_STATS = _build_asof_stats_sql("phase_brand_month", "brand, month")
ASOF_BRAND_STATS = _build_asof_stats_sql("phase_brand", "brand")
ASOF_COUNTRY_MONTH_STATS = _build_asof_stats_sql(
    "phase_country_month", "country, month"
)
ASOF_COUNTRY_STATS = _build_asof_stats_sql("phase_country", "country")
ASOF_WEEKDAY_STATS = _build_asof_stats_sql("phase_dayweek", "dayweek")
ASOF_WORKING_DAY_STATS = _build_asof_stats_sql("phase_wd", "wd")
ASOF_WORKING_DAY_MONTH_STATS = _build_asof_stats_sql("phase_wd_month", "wd, month")

ASOF_STATS_YEARLY_REFRESH = f"""
    SELECT country, brand, month, as_of_year, {past_statistics("phase_bcm")}
    FROM {HISTORY} JOIN (SELECT DISTINCT year(date)::INT + 1 AS as_of_year FROM phase_history)
      ON year(date) < as_of_year
    GROUP BY ALL"""
