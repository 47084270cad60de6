"""Plain SQL equivalents of the loading and fitting jobs."""

from dayshare.queries.shared_sql import (
    CURRENT_VERSIONS,
    DAY,
    GAMMA,
    GAMMA_LOG,
    HISTORY,
    NORM,
    NORM_LOG,
    PANEL,
)

PANEL_LOAD = f"""
    SELECT * EXCLUDE (day, week),
           ln(if(phase > -1, 1 + phase, NULL)) AS log_phase, ln(if(monthly > -1, 1 + monthly, NULL)) AS log_monthly
    FROM {PANEL}"""

HORIZON_SERIES_PANEL = f"""
    SELECT * EXCLUDE (year, day, week) FROM {PANEL} SEMI JOIN phase_horizon USING (country, brand)"""

HISTORY_UPSERT = f"""
    WITH versions AS (SELECT * EXCLUDE (received_at, n_versions) FROM {CURRENT_VERSIONS})
    SELECT *, 'kept' AS action, NULL::BIGINT AS feed_id FROM {HISTORY} ANTI JOIN versions USING ({DAY})
    UNION ALL BY NAME SELECT *, 'updated' AS action FROM versions SEMI JOIN phase_history USING ({DAY})
    UNION ALL BY NAME SELECT *, 'inserted' AS action FROM versions ANTI JOIN phase_history USING ({DAY})"""

NUMERIC_NARROWING = """
    WITH never_empty AS (FROM phase_history UNION ALL BY NAME SELECT NULL AS country),
    cells AS (
        FROM (SELECT COLUMNS(* EXCLUDE (country, brand, date, main_channel, ther_area))::DOUBLE FROM never_empty)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    SELECT column_name, min(cell) AS min_value, max(cell) AS max_value,
           CASE WHEN column_name IN ('wd_perc', 'hospital_rate', 'phase', 'monthly')
                    THEN if(max(abs(cell)) < 3.4028234663852886e38, 'float', 'double')
                WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                WHEN min_value > -2147483648 AND max_value < 2147483647 OR min_value IS NULL THEN 'int'
                ELSE 'bigint' END AS narrow_type
    FROM cells GROUP BY column_name"""

FIT_PARAMETER_LOAD = f"""
    SELECT * FROM {GAMMA}
    FULL JOIN {NORM} USING (brand, country, month)
    FULL JOIN {GAMMA_LOG} USING (brand, country, month)
    FULL JOIN {NORM_LOG} USING (brand, country, month)"""

NORMAL_FIT_BY_SERIES_MONTH = f"""
    SELECT country, brand, month, count(*) AS n, avg(phase) AS alpha_norm_no_log, stddev_pop(phase) AS beta_norm_no_log,
           avg(log_phase) AS alpha_norm_log, stddev_pop(log_phase) AS beta_norm_log
    FROM (SELECT *, ln(if(phase > -1, 1 + phase, NULL)) AS log_phase FROM {HISTORY})
    WHERE date < DATE '2021-01-01' AND phase IS NOT NULL
    GROUP BY ALL"""
