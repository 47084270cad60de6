"""Tests that each query expressible in SQL matches its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from dayshare.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql

# These queries return rows even for empty input, compute input statistics first, or read back their own output.
SENSITIVE_TO_EMPTY_INPUT = [
    "asof_brand_stats",
    "asof_stats_yearly_refresh",
    "backtest_stored_predictions",
    "exploration_report",
    "last_year_baseline_backtest",
    "null_counts",
    "numeric_narrowing",
    "panel_load",
    "phase_histogram",
    "postprocess_and_export",
    "postprocess_variant_scores",
    "rolling_origin_folds",
    "run_log_summary",
    "stream_feed_ingest",
    "stream_forecast_score",
    "stream_horizon_features",
    "tuned_postprocess_export",
    "zero_threshold_sweep",
]


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )
