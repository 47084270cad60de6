"""Reference SQL for the exploration queries."""

from dayshare.queries.shared_sql import HISTORY, PANEL


def _build_report_sql(dataset: str, other_dataset: str, above_one_expr: str) -> str:
    def build_unmatched_count_sql(key: str) -> str:
        return f"(SELECT count(*) FROM (SELECT {key} FROM phase_{dataset} EXCEPT SELECT {key} FROM phase_{other_dataset}))"

    return f"""
    SELECT '{dataset}' AS dataset, count(*) AS n_rows, count(DISTINCT brand) AS n_brands,
           count(DISTINCT country) AS n_countries, count(DISTINCT (country, brand)) AS n_series,
           {build_unmatched_count_sql("brand")} AS own_brands, {build_unmatched_count_sql("country")} AS own_countries, {build_unmatched_count_sql("country, brand")} AS own_series,
           count(DISTINCT brand) FILTER (country IN ('Brennovak', 'Calvessim')) AS focus_brands,
           count(DISTINCT country) FILTER (hospital_rate IS NULL) AS countries_missing_rate,
           count(DISTINCT brand) FILTER (hospital_rate IS NULL) AS brands_missing_rate,
           {above_one_expr} AS any_phase_above_one
    FROM phase_{dataset}"""


def _build_histogram_sql(relation: str, value_column: str, count_alias: str) -> str:
    return f"""
    WITH numbers AS (SELECT {value_column} AS x FROM {relation}),
    span AS (
        SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, (max(x) + margin - low) / 100 AS width
        FROM numbers HAVING count(x) > 0),
    bins AS (
        SELECT bin::INT AS bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
        FROM (SELECT *, unnest(range(100)) AS bin FROM span))
    SELECT bin, bin_low, bin_high, count(x) AS {count_alias}
    FROM bins LEFT JOIN numbers ON x >= bin_low - 1e-12 AND x < if(bin = 99, bin_high + 1, bin_high - 1e-12)
    GROUP BY ALL"""


def _build_box_plot_sql(source_query: str, keys: str) -> str:
    return f"""
    WITH phases AS (SELECT * FROM ({source_query}) WHERE phase IS NOT NULL),
    boxes AS (
        SELECT {keys}, quantile_cont(phase, 0.25) AS q1, median(phase) AS median, quantile_cont(phase, 0.75) AS q3
        FROM phases GROUP BY ALL),
    fenced AS (
        SELECT *, phase BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM phases JOIN boxes USING ({keys}))
    SELECT {keys}, count(*) AS n, avg(phase) AS mean_phase, q1, median, q3,
           least(min(phase) FILTER (inside), q1) AS whisker_low,
           greatest(max(phase) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY {keys}, q1, median, q3"""


EXPLORATION_REPORT = f"""
    {_build_report_sql("history", "horizon", "coalesce(max(phase) > 1, false)")}
    UNION ALL {_build_report_sql("horizon", "history", "NULL")}"""

UNSHARED_KEYS = f"""
    WITH series AS (SELECT DISTINCT country, brand, source FROM {PANEL})
    SELECT level, country, brand, min(source) AS only_in
    FROM (SELECT 'series' AS level, country, brand, source FROM series
          UNION ALL SELECT 'brand', NULL, brand, source FROM series
          UNION ALL SELECT 'country', country, NULL, source FROM series)
    GROUP BY ALL HAVING count(DISTINCT source) = 1"""

NULL_COUNTS = """
    SELECT column_name, n_rows - n_known AS n_null, n_rows
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM phase_history)
    UNPIVOT (n_known FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))"""

HISTORY_MONTH_AUDIT = """
    SELECT country, brand, year(date)::INT AS year, month, (sum(copies) - count(*))::BIGINT AS repeated_rows,
           count(*) - count(DISTINCT wd) AS repeated_wd, count(*) - count(phase) AS null_phases,
           count(*) FILTER (phase < 0) AS negative_phases, count(*) FILTER (phase > 1) AS phases_above_one,
           count(DISTINCT monthly) AS monthly_values, coalesce(abs(sum(phase) - 1) <= 0.00010001, false) AS sums_to_one
    FROM (SELECT *, count(*) AS copies FROM phase_history GROUP BY ALL)
    GROUP BY ALL
    HAVING repeated_rows + repeated_wd + null_phases + negative_phases + phases_above_one > 0
        OR monthly_values <> 1 OR NOT sums_to_one"""

SERIES_ATTRIBUTE_STABILITY = """
    SELECT country, brand, count(DISTINCT ther_area) AS n_ther_areas, count(DISTINCT main_channel) AS n_main_channels
    FROM phase_history GROUP BY ALL"""

ATTRIBUTE_DISTRIBUTION = """
    SELECT attribute, value, count(DISTINCT (country, brand)) AS n_series
    FROM phase_history UNPIVOT INCLUDE NULLS (value FOR attribute IN (ther_area, main_channel))
    GROUP BY ALL"""

HOSPITAL_RATE_BY_CHANNEL = """
    SELECT main_channel, count(hospital_rate) AS n_rates, avg(hospital_rate) AS mean_hospital_rate
    FROM phase_history WHERE main_channel IS NOT NULL GROUP BY ALL"""

MIXED_NULL_CHANNEL_SERIES = """
    SELECT *, row_number() OVER (ORDER BY n_null DESC, n_filled, country, brand) AS position
    FROM (SELECT country, brand, count(*) - count(main_channel) AS n_null, count(main_channel) AS n_filled
          FROM phase_history GROUP BY ALL)
    WHERE n_null > 0 AND n_filled > 0"""

SERIES_HISTORY_LENGTH = """
    SELECT country, brand, min(date) AS first_date, max(date) AS last_date,
           (last_date - first_date)::INT AS days, days / 365 AS years
    FROM phase_history GROUP BY country, brand"""

HISTORY_LENGTH_DISTRIBUTION = f"""
    SELECT days, years, count(*) AS n_series, count(*) / sum(count(*)) OVER () AS share
    FROM ({SERIES_HISTORY_LENGTH}) GROUP BY days, years"""

HISTORY_LENGTH_HISTOGRAM = _build_histogram_sql(
    f"({SERIES_HISTORY_LENGTH})", "years", "n_series"
)

LAUNCH_COHORTS = f"""
    SELECT year(first_date)::INT AS year, month(first_date)::INT AS month,
           concat(year(first_date), '-', month(first_date)) AS year_month, count(*) AS n_series
    FROM ({SERIES_HISTORY_LENGTH}) GROUP BY ALL"""

SUNDAY_FIRST_ROWS = f"""
    SELECT row_number() OVER (ORDER BY brand, country, date)::INT AS position, *
    FROM {HISTORY} WHERE dayweek = 6 QUALIFY position <= 10"""

SERIES_FIRST_ROWS = f"""
    SELECT row_number() OVER (ORDER BY date)::INT AS position, *
    FROM {HISTORY} WHERE country = 'Orsavel' AND brand = 'WLGBLJ' QUALIFY position <= 10"""

SUNDAY_PHASE_FREQUENCIES = """
    SELECT phase, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS proportion
    FROM phase_history WHERE dayweek = 6 AND phase IS NOT NULL GROUP BY phase"""

PHASE_HISTOGRAM = _build_histogram_sql("phase_history", "phase", "n_rows")

PHASE_BOX_BY_MONTH_PROGRESS = _build_box_plot_sql(
    """SELECT greatest(1, ceil((wd_perc - min(wd_perc) OVER () - 1e-9)
                               / nullif((max(wd_perc) OVER () - min(wd_perc) OVER ()) / 30, 0)))::INT AS bin, phase
       FROM phase_history""",
    "bin",
)

PHASE_BOX_BY_DAY = _build_box_plot_sql(
    "SELECT * FROM phase_history UNPIVOT (day_number FOR dimension IN (wd, dayweek))",
    "dimension, day_number",
)
