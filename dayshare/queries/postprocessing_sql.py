"""Prediction post-processing in plain SQL."""

from dayshare.queries.shared_sql import (
    DAY,
    HISTORY,
    PREDICTIONS,
    SERIES_MONTH,
    loss,
    clip_at_zero,
    share,
    zero_offsets,
)

POSTPROCESS_NORMALISE = f"SELECT {DAY}, {share('x')} AS prediction FROM {PREDICTIONS}"

POSTPROCESS_ZERO_THRESHOLD = (
    f"SELECT {DAY}, {share(clip_at_zero('x'))} AS prediction FROM {PREDICTIONS}"
)

POSTPROCESS_MIN_MAX = f"""
    SELECT {DAY}, scaled, {share("scaled")} AS prediction
    FROM (SELECT *, (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS scaled FROM {PREDICTIONS})"""

POSTPROCESS_ABSOLUTE_MINIMUM = f"""
    SELECT {DAY}, lifted, {share("lifted")} AS prediction
    FROM (SELECT *, x + abs(min(x) OVER ()) AS lifted FROM {PREDICTIONS})"""

ZERO_QUANTILE_OFFSETS = f"SELECT * FROM {zero_offsets()}"

PREDICTION_COVERAGE_GAPS = f"""
    SELECT country, brand, year(date)::INT AS year, month(date)::INT AS month, count(wanted) AS wanted_days,
           count(*) - count(given) AS missing_days, count(*) - count(wanted) AS extra_days
    FROM (SELECT DISTINCT {DAY}, true AS wanted FROM phase_horizon)
    FULL JOIN (SELECT DISTINCT {DAY}, true AS given FROM raw_predictions
               WHERE date >= DATE '2022-01-01' AND prediction IS NOT NULL) USING ({DAY})
    GROUP BY ALL HAVING missing_days + extra_days > 0"""

POSTPROCESS_AND_EXPORT = f"""
    SELECT {DAY}, {share(clip_at_zero("x - coalesce(zero_offset, 0)"))} AS prediction
    FROM (SELECT *, month(date) AS month FROM {PREDICTIONS} WHERE date >= DATE '2022-01-01')
    LEFT JOIN {zero_offsets()} USING (country, brand, month)"""

_RECIPE = "use_offset, min_max, absolute_minimum, threshold"


def _shares_by_recipe(
    config_table: str, prediction_filter: str, history_filter: str
) -> str:
    min_expr, max_expr = (
        f"{function}(x) OVER (PARTITION BY {_RECIPE})" for function in ("min", "max")
    )
    return f"""(
    WITH days AS (SELECT {DAY}, month(date) AS month, x FROM {PREDICTIONS} WHERE {prediction_filter}),
    lowered AS (
        SELECT {DAY}, {_RECIPE}, if(use_offset, x - coalesce(zero_offset, 0), x) AS x
        FROM {config_table}, days LEFT JOIN {zero_offsets(history_filter)} USING (country, brand, month)),
    scaled AS (SELECT * REPLACE (if(min_max, (x - {min_expr}) / nullif({max_expr} - {min_expr}, 0), x) AS x) FROM lowered),
    lifted AS (SELECT * REPLACE (if(absolute_minimum, x + abs({min_expr}), x) AS x) FROM scaled)
    SELECT {DAY}, {share("if(x < threshold, 0, x)", f"{_RECIPE}, {SERIES_MONTH}")} AS prediction, {_RECIPE}
    FROM lifted)"""


TUNED_POSTPROCESS_EXPORT = f"""
    WITH recipes AS (
        FROM (VALUES (false), (true)) AS a(use_offset), (VALUES (false), (true)) AS b(min_max),
             (VALUES (false), (true)) AS c(absolute_minimum),
             (SELECT unnest([NULL, 0, 0.01, 0.02])::DOUBLE AS threshold)),
    scores AS (
        SELECT {_RECIPE}, round(sqrt(avg({loss()})), 8) AS score
        FROM (FROM recipes UNION ALL BY NAME
              FROM {_shares_by_recipe("recipes", "year(date) = 2021", "year(date) < 2021")})
        LEFT JOIN {HISTORY} USING ({DAY}) GROUP BY ALL),
    winner AS (FROM scores ORDER BY score, use_offset, min_max, absolute_minimum, threshold NULLS FIRST LIMIT 1)
    SELECT *, (SELECT score FROM winner) AS score
    FROM {_shares_by_recipe("winner", "date >= DATE '2022-01-01'", "true")}"""
