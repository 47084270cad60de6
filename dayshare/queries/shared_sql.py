"""SQL fragments shared across queries."""

DAY = "country, brand, date"
SERIES_MONTH = "country, brand, year(date), month(date)"

HISTORY = "(SELECT DISTINCT * FROM phase_history)"
PREDICTIONS = "(SELECT DISTINCT *, exp(prediction) - 1 AS x FROM raw_predictions)"

PANEL = """(
    SELECT *, year(date)::INT AS year, day(date)::INT AS day, week(date)::INT AS week
    FROM (SELECT *, 'history' AS source FROM phase_history
          UNION BY NAME
          SELECT *, 'horizon' AS source FROM phase_horizon))"""

FOLDS = "(SELECT unnest([2019, 2020, 2021]) AS fold_year)"

ACCEPTED_FEED = r"""(
    SELECT DISTINCT * REPLACE (try_cast(date AS DATE) AS date)
    FROM phase_feed AS feed
    WHERE regexp_matches(country, '[^ ]') AND regexp_matches(brand, '[^ ]')
      AND regexp_full_match(feed.date, '\d{4}-\d{2}-\d{2}') AND try_cast(feed.date AS DATE) >= DATE '0001-01-01')"""

CURRENT_VERSIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY {DAY}) AS n_versions
    FROM {ACCEPTED_FEED}
    QUALIFY row_number() OVER (PARTITION BY {DAY} ORDER BY received_at DESC, feed_id DESC) = 1)"""


def loss(prediction: str = "prediction") -> str:
    """Return the SQL expression for a day's weighted squared error."""
    return f"pow(phase - {prediction}, 2) * monthly * [1.0, 0.75, 0.66, 0.5][quarter(date)]::DOUBLE"


def share(expr: str, partition_by: str = SERIES_MONTH) -> str:
    """Return SQL for ``expr`` as a share of its partition total, by default per series-month."""
    return f"coalesce(({expr}) / nullif(sum({expr}) OVER (PARTITION BY {partition_by}), 0), 0)"


def clip_at_zero(expr: str) -> str:
    """Return a SQL expression that clips negative values to 0 and preserves nulls."""
    return f"CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END"


def past_statistics(prefix: str, phase_col: str = "phase") -> str:
    """Return SQL aggregates for the mean, standard deviation, maximum, median and count."""
    functions = {
        "mean": "avg",
        "std": "stddev_samp",
        "max": "max",
        "median": "median",
        "count": "count",
    }
    return ", ".join(
        f"{function}({phase_col}) AS {prefix}_{name}"
        for name, function in functions.items()
    )


def zero_offsets(condition: str = "true") -> str:
    """Return a subquery that fits zero offsets on the history rows matching ``condition``."""
    return f"""(
    SELECT country, brand, month, n_rows, zero_share,
           phases[floor(place)::INT + 1]
           + (phases[ceil(place)::INT + 1] - phases[floor(place)::INT + 1]) * (place - floor(place)) AS zero_offset
    FROM (SELECT country, brand, month, count(*) AS n_rows, count(*) FILTER (phase = 0) / count(*) AS zero_share,
                 list(phase ORDER BY phase) FILTER (phase IS NOT NULL) AS phases,
                 zero_share * (count(phase) - 1) AS place
          FROM {HISTORY} WHERE {condition} GROUP BY country, brand, month))"""


def deduplicate_params(relation: str, *param_cols: str) -> str:
    """Return a subquery that keeps the first row per non-null key, ordered by ``param_cols`` descending."""
    return f"""(
    SELECT brand, country, month, {", ".join(param_cols)} FROM {relation}
    WHERE brand IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY brand, country, month
                               ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in param_cols)}) = 1)"""


def parse_list_params(table: str, list_col: str, *param_cols: str) -> str:
    """Return a subquery that parses string-encoded parameter lists, drops invalid rows and deduplicates by key."""
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    list_pattern = f"{number_pattern}(,{number_pattern})*"
    parsed_sql = rf"""(
    SELECT *, {", ".join(f"items[{i}] AS {name}" for i, name in enumerate(param_cols, 1))}
    FROM (SELECT *, [try_cast(trim(item) AS DOUBLE) FOR item IN string_split({list_col}[2:-2], ',')] AS items
          FROM {table} WHERE regexp_full_match({list_col}, '\[{list_pattern}\]|\({list_pattern}\)'))
    WHERE len(items) >= {len(param_cols)} AND list_bool_and([coalesce(isfinite(item), false) FOR item IN items]))"""
    return deduplicate_params(parsed_sql, *param_cols)


GAMMA = parse_list_params(
    "gamma_params", "gamma_fit", "alpha_gamma", "beta_gamma", "mu_gamma"
)
NORM = parse_list_params(
    "norm_params", "norm_fit", "alpha_norm_no_log", "beta_norm_no_log"
)
GAMMA_LOG = deduplicate_params(
    "gamma_log_params", "alpha_gamma_log", "beta_gamma_log", "mu_gamma_log"
)
NORM_LOG = deduplicate_params("norm_log_params", "alpha_norm_log", "beta_norm_log")
