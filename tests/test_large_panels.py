"""Tests for large-panel partitioning, using small synthetic panels and a reduced task size."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dayshare.keys import DAY_KEYS
from dayshare.operators import feed, past_stats, scoring, tasks
from dayshare.operators.panel import deduplicate_days
from dayshare.operators.pool import Pool
from dayshare.operators.quantiles import quantiles_from_counts
from dayshare.queries import inputs, lags_sql, loading_sql, past_stats_sql, scoring_sql
from dayshare.queries.catalog import QUERIES
from dayshare.sources.tables import read_table, create_small_dataframe
from tests.building import make_edge_case_tables, day, make_history_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def small_tasks(spark, awkward_dir, monkeypatch):
    """Reduce the task size so the history spans eight tasks, and disable automatic broadcast joins."""
    monkeypatch.setattr(
        tasks, "DAYS_PER_TASK", inputs.history(spark, awkward_dir).count() // 8
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_balanced_partitions(df) -> None:
    partition_sizes = np.bincount(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    assert (
        len(partition_sizes) >= 8 and partition_sizes.max() <= 2 * tasks.DAYS_PER_TASK
    )


def assert_correct_and_balanced(df, sql: str, data_dir: str) -> None:
    assert_matches_sql(df, sql, data_dir)
    assert_balanced_partitions(df)


def test_lag_deviations_are_sorted_in_bounded_partitions(
    spark, awkward_dir, small_tasks
):
    assert_correct_and_balanced(
        QUERIES["lag_deviations"](spark, awkward_dir),
        lags_sql.LAG_DEVIATIONS,
        awkward_dir,
    )


def test_lookup_too_large_to_broadcast_is_joined_in_bounded_partitions(
    spark, awkward_dir, small_tasks
):
    panel = inputs.panel(spark, awkward_dir, "month", "phase")
    pool = Pool(panel.days, panel.rows, broadcast_bytes=0)
    result_df = past_stats.with_past_stats(pool.days, past_stats.BY_BRAND_MONTH, pool)
    assert_correct_and_balanced(
        inputs.select_added_columns(result_df, pool),
        past_stats_sql.ASOF_BRAND_MONTH_STATS,
        awkward_dir,
    )


def test_zero_lags_are_sorted_in_bounded_partitions(spark, awkward_dir, small_tasks):
    assert_correct_and_balanced(
        QUERIES["zero_phase_lags"](spark, awkward_dir),
        lags_sql.ZERO_PHASE_LAGS,
        awkward_dir,
    )


def test_multiple_quantiles_are_exact_without_counting_every_distinct_value(spark):
    values = np.concatenate(
        [
            np.zeros(300),
            np.random.default_rng(1).random(400).repeat(2),
            1 + np.arange(90) * 1e-9,
        ]
    )
    groups = {1: values, 2: values[-7:], 3: values[:1]}
    probabilities = [0.0, 0.1, 0.2525, 0.5, 0.613, 0.97, 1.0]
    records = [
        {"key": key, "value": value, "n": 1}
        for key, group in groups.items()
        for value in group
    ]
    result_df = quantiles_from_counts(
        create_small_dataframe(spark, records, "key int, value double, n int"),
        "key",
        "value",
        probabilities,
    )
    assert "LeftSemi" in get_physical_plan(result_df)
    expected = {
        (key, p): np.quantile(group, p)
        for key, group in groups.items()
        for p in probabilities
    }
    assert {
        (row.key, row.fraction): row.quantile for row in result_df.collect()
    } == pytest.approx(expected, rel=1e-13)


def test_reshaped_shares_are_independent_of_partition_size(spark, awkward_dir, request):
    expected = QUERIES["prediction_distribution_reshape"](spark, awkward_dir).toArrow()
    request.getfixturevalue("small_tasks")
    assert_same_rows(
        QUERIES["prediction_distribution_reshape"](spark, awkward_dir), expected
    )


@pytest.mark.parametrize("even", [True, False])
def test_large_feed_upsert_uses_single_shuffle(spark, awkward_dir, monkeypatch, even):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    if not even:
        monkeypatch.setattr(tasks, "DAYS_PER_TASK", 50)
    merged_df = feed.upsert(
        inputs.history(spark, awkward_dir), read_table(spark, awkward_dir, "phase_feed")
    )
    _, pre_shuffle_plan = get_physical_plan(merged_df).split("Exchange")
    assert ("Aggregate" not in pre_shuffle_plan) == even
    assert_matches_sql(
        QUERIES["history_upsert"](spark, awkward_dir),
        loading_sql.HISTORY_UPSERT,
        awkward_dir,
    )


def test_predictions_are_joined_to_labels_in_bounded_partitions(
    spark, awkward_dir, small_tasks
):
    predictions_df = deduplicate_days(inputs.predictions(spark, awkward_dir))
    assert_balanced_partitions(
        scoring.with_labels(predictions_df, inputs.history(spark, awkward_dir))
    )
    scores_df = QUERIES["backtest_stored_predictions"](spark, awkward_dir)
    assert_matches_sql(scores_df, scoring_sql.BACKTEST_STORED_PREDICTIONS, awkward_dir)


@pytest.mark.parametrize("copies", [1, 600])
def test_wide_rows_use_map_side_aggregation_only_with_skewed_season(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(tasks, "DAYS_PER_TASK", 200)
    rows = [
        day(date(2021, 1, 1) + timedelta(9 * n), brand=str(brand))
        for brand in range(25)
        for n in range(40)
    ]
    deduped_df = deduplicate_days(make_history_df(spark, rows + rows[:1] * copies))
    assert ("collect_set" in get_physical_plan(deduped_df).split("Exchange")[-1]) == (
        copies > 1
    )
    assert (
        deduped_df.count()
        == deduped_df.select(*DAY_KEYS).distinct().count()
        == len(rows)
    )


def test_large_panel_loads_fully_and_rejects_conflicting_duplicates(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    assert_matches_sql(
        QUERIES["panel_load"](spark, awkward_dir), loading_sql.PANEL_LOAD, awkward_dir
    )
    with pytest.raises(Exception, match="differing rows share"):
        deduplicate_days(
            make_history_df(spark, [day("2021-01-04", 0.1), day("2021-01-04", 0.2)])
        ).collect()


def test_monthly_totals_are_joined_in_bounded_partitions(
    spark, awkward_dir, small_tasks
):
    assert_correct_and_balanced(
        QUERIES["monthly_total_lag"](spark, awkward_dir),
        lags_sql.MONTHLY_TOTAL_LAG,
        awkward_dir,
    )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with each history row exactly twice, so no season key is skewed."""
    tables = make_edge_case_tables()
    history = list(
        {
            tuple(row[key] for key in DAY_KEYS): row for row in tables["phase_history"]
        }.values()
    )
    return write_tables(
        tmp_path_factory.mktemp("even"), **tables | {"phase_history": 2 * history}
    )


def assert_correct_without_shuffle(df, sql: str, data_dir: str) -> None:
    plan = get_physical_plan(df)
    scan_stages = [
        stage.split("FileScan")[0]
        for stage in plan.split("Exchange")
        if "phase_history" in stage
    ]
    assert (
        scan_stages
        and "collect_set" in plan
        and not any("collect_set" in stage for stage in scan_stages)
    )
    assert_matches_sql(df, sql, data_dir)


@pytest.mark.parametrize("copies", [1, 600])
def test_skewed_season_does_not_force_map_side_aggregation_of_other_seasons(
    spark, monkeypatch, copies
):
    rows = [
        day(date(2021, 1, 1) + timedelta(9 * n), brand=str(brand))
        for brand in range(25)
        for n in range(40)
    ]
    input_df = make_history_df(spark, rows + rows[:1] * copies).select(
        *DAY_KEYS, "phase"
    )
    input_df = input_df.withColumn("brand", F.nullif("brand", F.lit("7")))
    expected_df = deduplicate_days(input_df)
    monkeypatch.setattr(tasks, "DAYS_PER_TASK", 200)
    deduped_df = deduplicate_days(input_df)
    _, pre_shuffle_plan, *skew_stages = get_physical_plan(deduped_df).split("Exchange")
    assert "Scan" in pre_shuffle_plan.split("collect_set")[0] and len(skew_stages) == (
        copies > 1
    )
    assert_same_rows(deduped_df, expected_df)
    assert deduped_df.count() == 24 * 40


def test_conflicting_duplicates_in_skewed_season_raise(spark, monkeypatch):
    monkeypatch.setattr(tasks, "DAYS_PER_TASK", 10)
    with pytest.raises(Exception, match="differing rows share"):
        deduplicate_days(
            make_history_df(
                spark, [day("2021-01-04", 0.1)] * 60 + [day("2021-01-04", 0.2)]
            )
        ).collect()


def test_zero_lags_avoid_map_side_collect_set(spark, even_dir, monkeypatch):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    result_df = QUERIES["zero_phase_lags"](spark, even_dir)
    assert_correct_without_shuffle(result_df, lags_sql.ZERO_PHASE_LAGS, even_dir)


def test_monthly_totals_avoid_map_side_collect_set(spark, even_dir, monkeypatch):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    result_df = QUERIES["monthly_total_lag"](spark, even_dir)
    assert_correct_without_shuffle(result_df, lags_sql.MONTHLY_TOTAL_LAG, even_dir)


@pytest.mark.parametrize("columns", [(), ("monthly", "month")])
def test_monthly_bitmap_deduplication_returns_each_day_once(
    spark, monkeypatch, columns
):
    dates = [
        start_date + timedelta(n)
        for start_date in (date(1969, 12, 20), date(2019, 12, 1))
        for n in range(100)
    ]
    rows = [
        day(row_date, monthly=[None, 5.0, float("nan")][row_date.day % 3])
        for row_date in dates
    ]
    input_df = make_history_df(
        spark, rows + rows[:40] + [day("2020-01-31", brand=None)]
    ).select(*DAY_KEYS, *columns)
    expected_df = deduplicate_days(input_df)
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    deduped_df = deduplicate_days(input_df)
    assert "bit_or" in get_physical_plan(deduped_df) and deduped_df.count() == len(
        dates
    )
    assert_same_rows(deduped_df, expected_df)


@pytest.mark.parametrize("other", [None, 7.0])
def test_monthly_bitmap_deduplication_rejects_conflicting_totals(
    spark, monkeypatch, other
):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    input_df = make_history_df(
        spark, [day("2021-01-31"), day("2021-01-31", monthly=other)]
    )
    with pytest.raises(Exception, match="differing rows share"):
        deduplicate_days(input_df.select(*DAY_KEYS, "monthly")).select(
            *DAY_KEYS
        ).collect()


def test_zero_lags_sort_each_partition_once(spark, awkward_dir, small_tasks):
    result_df = QUERIES["zero_phase_lags"](spark, awkward_dir)
    assert get_physical_plan(result_df).count("- Sort ") == 1
    assert_matches_sql(result_df, lags_sql.ZERO_PHASE_LAGS, awkward_dir)


def test_zero_lags_distinguish_null_from_non_null_working_days(spark, tmp_path):
    prior_year_rows = [
        day("2020-03-02", 0.0, wd=None),
        day("2020-03-03", 0.0, wd=-1),
        day("2020-03-09", None, wd=0),
    ]
    target_rows = [
        day(date(2021, 3, 1 + 7 * week), wd=wd)
        for week, wd in enumerate([None, 0, -1, 63])
    ]
    data_dir = write_tables(
        tmp_path, phase_history=prior_year_rows + target_rows, phase_horizon=[]
    )
    result_df = (
        QUERIES["zero_phase_lags"](spark, data_dir, lag_years=1)
        .filter("year(date) = 2021")
        .orderBy("date")
    )
    assert [row[3:] for row in result_df.collect()] == [
        (1, 2, None),
        (0, 2, 2),
        (1, 2, 0),
        (None, 2, None),
    ]


def test_monthly_totals_use_explicit_partition_count_to_prevent_coalescing(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tasks, "FEW_TASKS", 0)
    result_df = QUERIES["monthly_total_lag"](spark, awkward_dir)
    exchange_node = (
        get_physical_plan(result_df)
        .split("Window")[1]
        .split("Exchange")[1]
        .splitlines()[0]
    )
    assert "REPARTITION_BY_NUM" in exchange_node
    assert_matches_sql(result_df, lags_sql.MONTHLY_TOTAL_LAG, awkward_dir)
