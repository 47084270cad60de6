"""Forecast scores, folds and run-log reports in plain SQL."""

from dayshare.queries.shared_sql import (
    DAY,
    FOLDS,
    HISTORY,
    PREDICTIONS,
    SERIES_MONTH,
    loss,
    clip_at_zero,
    share,
    zero_offsets,
)

_LOSSES = (
    f"(SELECT *, {loss()} AS loss FROM forecasts LEFT JOIN {HISTORY} USING ({DAY}))"
)
_HYPERPARAMETERS = (
    "model_params.n_estimators, model_params.num_leaves, model_params.learning_rate"
)

FORECAST_SUM_VIOLATIONS = """
    SELECT forecast_name, country, brand, year(date)::INT AS year, month(date)::INT AS month,
           count(*) AS n_rows, count(DISTINCT date) AS n_days, coalesce(sum(prediction), 0) AS sum_pred
    FROM forecasts GROUP BY ALL HAVING abs(sum_pred - 1) > 0.00010001"""

SCORE_FORECASTS = f"""
    WITH bad AS (SELECT forecast_name, count(*) AS months FROM ({FORECAST_SUM_VIOLATIONS}) GROUP BY ALL)
    SELECT forecast_name, count(*) AS n_rows, count(*) - count(prediction) AS null_predictions,
           coalesce(max(months), 0) AS bad_months, null_predictions + bad_months = 0 AS valid,
           count(loss) AS n_scored, if(valid, round(sqrt(avg(loss)), 8), NULL) AS score
    FROM {_LOSSES} LEFT JOIN bad USING (forecast_name) GROUP BY forecast_name"""

SCORE_BY_COUNTRY_QUARTER = f"""
    SELECT forecast_name, country, year(date)::INT AS year, quarter(date)::INT AS quarter,
           count(*) AS n_scored, sqrt(avg(loss)) AS score
    FROM {_LOSSES} WHERE loss IS NOT NULL GROUP BY ALL"""

FORECAST_BIAS_BY_WORKING_DAY = f"""
    SELECT forecast_name, wd, count(*) AS n_scored, avg(phase) AS mean_phase, avg(prediction) AS mean_prediction,
           mean_prediction - mean_phase AS bias, sqrt(avg(loss)) AS score
    FROM {_LOSSES} WHERE loss IS NOT NULL GROUP BY ALL"""

WORST_SERIES_BY_ERROR = f"""
    SELECT forecast_name,
           row_number() OVER (PARTITION BY forecast_name ORDER BY loss DESC, country, brand)::INT AS position,
           country, brand, n_scored, loss, loss / nullif(sum(loss) OVER (PARTITION BY forecast_name), 0) AS loss_share
    FROM (SELECT forecast_name, country, brand, count(*) AS n_scored, sum(loss) AS loss
          FROM {_LOSSES} WHERE loss IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10"""

ROLLING_ORIGIN_FOLDS = f"""
    WITH members AS (
        SELECT *, min(role) OVER series = max(role) OVER series AS is_own
        FROM (SELECT *, if(year(date) < fold_year, 'train', 'validate') AS role
              FROM {HISTORY} JOIN {FOLDS} ON year(date) <= fold_year)
        WINDOW series AS (PARTITION BY fold_year, country, brand))
    SELECT fold_year, role, count(date) AS n_rows, count(phase) AS n_labelled,
           count(DISTINCT (country, brand)) FILTER (date IS NOT NULL) AS n_series,
           count(DISTINCT (country, brand)) FILTER (is_own) AS own_series,
           min(date) AS first_date, max(date) AS last_date
    FROM (SELECT fold_year, unnest(['train', 'validate']) AS role FROM {FOLDS})
    LEFT JOIN members USING (fold_year, role)
    GROUP BY ALL"""

BACKTEST_STORED_PREDICTIONS = f"""
    WITH shares AS (
        SELECT {DAY}, year(date) AS fold_year, {share(clip_at_zero("x"))} AS prediction FROM {PREDICTIONS}),
    months AS (
        SELECT fold_year, max(prediction) = 0 AS all_zero, count({loss()}) AS n, sum({loss()}) AS loss
        FROM shares LEFT JOIN {HISTORY} USING ({DAY}) GROUP BY fold_year, {SERIES_MONTH}),
    scores AS (
        SELECT fold_year, count(*) FILTER (all_zero) AS zero_months, coalesce(sum(n), 0)::BIGINT AS n_scored,
               round(sqrt(sum(loss) / sum(n)), 8) AS score
        FROM {FOLDS} LEFT JOIN months USING (fold_year) GROUP BY ALL)
    SELECT *, 1000 * avg(score) OVER () AS error_mean, 1000 * stddev_pop(score) OVER () AS error_std FROM scores"""

_METRICS = f"""
    count({loss()}) AS n_scored, round(sqrt(avg({loss()})), 8) AS score,
    count({loss()}) FILTER (prediction = 0) / nullif(n_scored, 0) AS predicted_zero_share,
    count({loss()}) FILTER (phase = 0) / nullif(n_scored, 0) AS actual_zero_share"""

_VARIANT_METRICS = f"""
    WITH variants AS (
        SELECT {DAY}, x AS plain, {clip_at_zero("x")} AS threshold,
               (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS min_max,
               x + abs(min(x) OVER ()) AS absolute_minimum,
               {clip_at_zero("x - coalesce(zero_offset, 0)")} AS "offset"
        FROM (SELECT *, month(date) AS month FROM {PREDICTIONS} WHERE year(date) = 2021)
        LEFT JOIN {zero_offsets("year(date) < 2021")} USING (country, brand, month)),
    shares AS (
        SELECT {DAY}, variant, {share("amount", f"variant, {SERIES_MONTH}")} AS prediction
        FROM variants UNPIVOT INCLUDE NULLS (amount FOR variant IN (COLUMNS(* EXCLUDE ({DAY})))))
    SELECT variant, {_METRICS}
    FROM (SELECT unnest(['plain', 'threshold', 'min_max', 'absolute_minimum', 'offset']) AS variant)
    LEFT JOIN shares USING (variant) LEFT JOIN {HISTORY} USING ({DAY})
    GROUP BY variant"""

POSTPROCESS_VARIANT_SCORES = (
    f"SELECT variant, n_scored, score FROM ({_VARIANT_METRICS})"
)

ZERO_SHARE_CALIBRATION = f"SELECT * EXCLUDE (score) FROM ({_VARIANT_METRICS})"

ZERO_THRESHOLD_SWEEP = f"""
    WITH levels AS (SELECT unnest([0.0, 0.002, 0.005, 0.01, 0.015, 0.02, 0.03])::DOUBLE AS threshold),
    shares AS (
        SELECT {DAY}, threshold, {share("if(x < threshold, 0, x)", f"threshold, {SERIES_MONTH}")} AS prediction
        FROM levels LEFT JOIN {PREDICTIONS} ON year(date) = 2021)
    SELECT threshold, {_METRICS} FROM shares LEFT JOIN {HISTORY} USING ({DAY}) GROUP BY threshold"""

LAST_YEAR_BASELINE_BACKTEST = f"""
    WITH days AS (SELECT *, year(date) AS fold_year FROM {HISTORY}),
    last_year AS (
        SELECT country, brand, month, wd, days.fold_year + 1 AS fold_year, max(phase) AS repeated
        FROM days GROUP BY ALL),
    means AS (
        SELECT wd, folds.fold_year, avg(phase) AS mean
        FROM days JOIN {FOLDS} AS folds ON days.fold_year < folds.fold_year GROUP BY ALL),
    shares AS (
        SELECT *, {share("greatest(coalesce(repeated, mean, 0), 0)")} AS prediction
        FROM days
        LEFT JOIN last_year USING (country, brand, month, wd, fold_year)
        LEFT JOIN means USING (wd, fold_year))
    SELECT fold_year, count(date) AS n_rows, count(date) - count(repeated) AS n_fallback,
           count({loss()}) AS n_scored, round(sqrt(avg({loss()})), 8) AS score
    FROM {FOLDS} LEFT JOIN shares USING (fold_year) GROUP BY fold_year"""

RUN_LOG_SUMMARY = f"""
    SELECT run_id, row_number() OVER (ORDER BY logged_at DESC, run_id DESC) AS position, logged_at,
           coalesce(len(errors), 0)::INT AS n_folds,
           if(list_count(errors) = len(errors), 1000 * list_avg(errors), NULL) AS error_mean,
           if(list_count(errors) = len(errors), 1000 * list_stddev_pop(errors), NULL) AS error_std, {_HYPERPARAMETERS}
    FROM (SELECT DISTINCT * FROM run_log)"""

BEST_RUN_PER_FEATURE_SET = f"""
    SELECT coalesce(array_to_string(list_sort(list_distinct(preprocessing_params)), ','), '') AS feature_set,
           len(errors)::INT AS n_folds, count(*) OVER (PARTITION BY feature_set, n_folds) AS n_runs,
           run_id, 1000 * list_avg(errors) AS error_mean, {_HYPERPARAMETERS}
    FROM (SELECT DISTINCT * FROM run_log)
    WHERE preprocessing_params IS NOT NULL AND len(errors) > 0 AND list_count(errors) = len(errors)
    QUALIFY row_number() OVER (PARTITION BY feature_set, n_folds ORDER BY round(list_avg(errors), 10), run_id) = 1"""
