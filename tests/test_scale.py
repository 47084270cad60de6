"""Tests for large-data and skew code paths, forced on small inputs, and for physical plan structure."""

import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayshare.operators import past_stats
from dayshare.operators.pool import SKEWED_GROUP_SHARE, Pool
from dayshare.operators.quantiles import exact_summary
from dayshare.operators.ranking import with_position
from dayshare.queries import inputs, past_stats_sql
from dayshare.queries.catalog import QUERIES
from dayshare.sources.tables import create_small_dataframe
from tests.building import day, make_days_df
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "odd": 0.613,
    "highest": 1.0,
}


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def make_edge_case_groups() -> dict[str, list[float | None]]:
    rng = random.Random(3)
    return {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-30, 30) for _ in range(500)],
        "mostly zero": [0.0] * 300 + [-0.0] * 5 + [rng.random() for _ in range(100)],
        "neighbouring doubles": [
            1 + rng.randrange(-50, 50) * 2.0**-52 for _ in range(400)
        ],
        "bucket edges": [
            sign * 2 ** (step / 64) for step in range(-70, 70) for sign in (1, -1)
        ],
        "tiny": [5e-324, 1e-323, -5e-324, 1e-310],
        "two apart": [-3.0, 7.0, None],
        "one": [0.25],
        "unknown": [None, None],
    }


def test_count_based_quantiles_are_exact(spark):
    groups = make_edge_case_groups()
    records = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    summary_df = exact_summary(
        create_small_dataframe(spark, records, "key string, value double"),
        ["key"],
        "value",
        QUANTILE_LEVELS,
    )
    stats_by_key = {row.key: row for row in summary_df.collect()}
    assert set(stats_by_key) == set(groups)
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        assert stats_by_key[key]["count"] == len(non_null)
        assert stats_by_key[key]["std"] == (
            pytest.approx(np.std(non_null, ddof=1)) if len(non_null) > 1 else None
        )
        for name, level in QUANTILE_LEVELS.items():
            expected = (
                pytest.approx(np.quantile(non_null, level), rel=1e-15, abs=5e-324)
                if non_null
                else None
            )
            assert stats_by_key[key][name] == expected, (key, name)


@pytest.mark.parametrize("counted", ["every group", "only the largest"])
def test_past_stats_match_across_execution_strategies(
    spark, sample_dir, as_if_large, counted
):
    panel = inputs.panel(spark, sample_dir, "phase")
    rows_per_task = (
        0
        if counted == "every group"
        else max(panel.sizes(["country"]).heaviest.values()) - 1
    )
    pool = Pool(panel.days, panel.rows, broadcast_bytes=0)
    stats_df = past_stats.with_past_stats(
        pool.days, past_stats.BY_COUNTRY, pool, rows_per_task
    )
    plan = get_physical_plan(stats_df)
    assert "_coarse" in plan and "Broadcast" not in plan
    assert ("sort_array" in plan) == (rows_per_task > 0)
    assert_matches_sql(
        inputs.select_added_columns(stats_df, pool),
        past_stats_sql.ASOF_COUNTRY_STATS,
        sample_dir,
    )


def test_join_salts_skewed_key_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large
):
    df = spark.range(6000).select(
        "id", F.expr("if(id < 4000, 'hot', nullif(string(id % 500), '0')) AS brand")
    )
    df = df.withColumn("date", F.lit(date(2021, 1, 4)))
    lookup_df = df.groupBy("brand").count().filter("brand <> '1'")
    broadcast_df, salted_df = (
        Pool(df, broadcast_bytes=threshold).join(df, lookup_df, ["brand"])
        for threshold in (10**6, 1000)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 3000


def test_detects_all_skewed_keys_with_high_partition_count(spark, monkeypatch):
    monkeypatch.setattr("dayshare.operators.pool._partitions", lambda _: 2000)
    df = spark.range(16_000).selectExpr(
        "string(if(id < 15000, id % 1500, id)) AS brand", "DATE '2021-01-04' AS date"
    )
    pool = Pool(df)
    assert (
        len(
            pool.sizes(["brand"]).heavier_than(
                pool.rows_per_partition(["brand"]) * SKEWED_GROUP_SHARE
            )
        )
        == 1500
    )


def test_yearly_lookup_size_estimate_scales_with_year_span(spark, as_if_large):
    def is_broadcast(years: range) -> bool:
        days_df = make_days_df(spark, [day(date(year, 1, 4)) for year in years])
        lookup_df = days_df.groupBy("brand", "year").count()
        return "Broadcast" in get_physical_plan(
            Pool(days_df, broadcast_bytes=1000).join(
                days_df, lookup_df, ["brand", "year"]
            )
        )

    assert is_broadcast(range(2016, 2022)) and not is_broadcast(range(1950, 2022))


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(900).select(
        "id",
        (F.col("id") % 2).alias("side"),
        (F.col("id") * 7919 % 1000).alias("value"),
    )
    ranked_df = with_position(df, [F.desc("value")], within=["side"])
    assert len(ranked_df.inputFiles()) > 2
    for side in (0, 1):
        sorted_rows = sorted(
            ranked_df.filter(F.col("side") == side).collect(),
            key=lambda row: -row.value,
        )
        assert [row.position for row in sorted_rows] == list(range(1, 451))


@pytest.mark.parametrize(
    "name",
    [
        "asof_series_month_stats",
        "lag_deviations",
        "zero_phase_lags",
        "week_phase_rollup",
        "zero_quantile_offsets",
        "postprocess_zero_threshold",
    ],
)
def test_per_series_queries_deduplicate_before_single_shuffle(
    spark, sample_dir, as_if_large, name
):
    post_shuffle, pre_shuffle = get_physical_plan(
        QUERIES[name](spark, sample_dir)
    ).split("Exchange")
    assert "Join" not in post_shuffle and "partial_collect_set" in pre_shuffle


@pytest.mark.parametrize("name", ["asof_weekday_stats", "asof_country_stats"])
def test_group_stats_use_only_broadcast_joins(spark, sample_dir, as_if_large, name):
    assert set(
        re.findall(r"\w+Join", get_physical_plan(QUERIES[name](spark, sample_dir)))
    ) == {"BroadcastHashJoin"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(country,Orsavel), EqualTo(brand,WLGBLJ)" in get_physical_plan(
        QUERIES["series_first_rows"](spark, sample_dir)
    )
    plan = get_physical_plan(QUERIES["zero_threshold_sweep"](spark, sample_dir))
    assert (
        plan.count("GreaterThanOrEqual(date,2021-01-01), LessThan(date,2022-01-01)")
        == 2
    )
    assert (
        "struct<country:string,brand:string,date:date,phase:double,monthly:double>"
        in plan
    )
