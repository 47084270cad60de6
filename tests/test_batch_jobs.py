"""Tests for batch job outputs, reruns and recovery after interruption."""

import csv
import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from dayshare.operators.backtests import CORRECTION_VARIANTS
from dayshare.operators.postprocess import Corrections
from dayshare.plans import refitting
from dayshare.plans.loading import load_panel, merge_feed
from dayshare.queries import (
    inputs,
    loading,
    past_stats,
    past_stats_sql,
    postprocessing,
    scoring,
)
from dayshare.sources import schemas
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import read_table, create_small_dataframe
from tests.building import (
    BAD_DATES,
    make_edge_case_tables,
    day,
    make_history_df,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"hospital_rate": None}, "differing rows share country, brand and date"),
        ({"brand": None}, "no brand"),
    ],
)
def test_invalid_batch_fails_load_and_preserves_existing_panel(
    spark, tmp_path, fault, complaint
):
    valid_row = day("2021-01-04")
    horizon_df = create_small_dataframe(spark, [day("2022-01-04")], schemas.HORIZON)
    for _ in range(2):
        load_panel(
            make_history_df(spark, [valid_row, valid_row]), horizon_df, str(tmp_path)
        )
    with pytest.raises(Exception, match=complaint):
        load_panel(
            make_history_df(spark, [valid_row, valid_row | fault]),
            horizon_df,
            str(tmp_path),
        )
    assert sorted(
        row.source for row in StoredTable(spark, f"{tmp_path}/panel").read().collect()
    ) == [
        "history",
        "horizon",
    ]


def test_feed_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    merged_df = loading.history_upsert(spark, awkward_dir, str(tmp_path))
    merge_feed(merged_df, read_table(spark, awkward_dir, "phase_feed"), str(tmp_path))
    assert_same_rows(
        inputs.history(spark, str(tmp_path)), merged_df.drop("action", "feed_id")
    )
    rejected_df = StoredTable(spark, f"{tmp_path}/rejected_feed").read().distinct()
    assert Counter(row.reason for row in rejected_df.collect()) == {
        "no country": 3,
        "no brand": 3,
        "date is not a day written yyyy-MM-dd": len(BAD_DATES),
    }


def test_numeric_narrowing_preserves_all_rows(spark, awkward_dir, tmp_path):
    report_df = loading.numeric_narrowing(spark, awkward_dir, str(tmp_path))
    narrow_types = {row.column_name: row.narrow_type for row in report_df.collect()}
    history_df = inputs.history(spark, awkward_dir)
    narrowed_df = StoredTable(spark, f"{tmp_path}/narrowed").read()
    assert (
        narrow_types["n_nwd_bef"],
        narrow_types["n_nwd_aft"],
        narrow_types["phase"],
    ) == ("tinyint", "smallint", "float")
    assert dict(narrowed_df.dtypes) == dict(history_df.dtypes) | narrow_types
    expected_df = history_df.withColumns(
        {
            name: F.col(name).cast("float")
            for name in narrow_types
            if narrow_types[name] == "float"
        }
    )
    assert_same_rows(narrowed_df.to(expected_df.schema), expected_df)


def test_yearly_refresh_resumes_at_first_unfinished_year(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history_df = inputs.history(spark, awkward_dir)
    table = StoredTable(spark, f"{tmp_path}/season_stats")
    original_write = StoredTable.write

    def interrupt_at_2020(self, df, part):
        if part == "2020":
            raise InterruptedError
        return original_write(self, df, part)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "write", interrupt_at_2020)
        refitting.refresh_season_stats(history_df, str(tmp_path))
    initial_partitions = table.parts()
    assert sorted(initial_partitions) == ["2017", "2018", "2019"]

    refitting.refresh_season_stats(history_df, str(tmp_path))
    all_partitions = table.parts()
    assert initial_partitions.items() < all_partitions.items()

    past_stats.asof_stats_yearly_refresh(
        spark, awkward_dir, str(tmp_path), close_again=[2018]
    )
    assert [
        partition
        for partition, path in table.parts().items()
        if path != all_partitions[partition]
    ] == ["2019"]
    assert_matches_sql(
        table.read(), past_stats_sql.ASOF_STATS_YEARLY_REFRESH, awkward_dir
    )


def test_export_filename_includes_run_metadata(spark, sample_dir, tmp_path):
    timestamp = datetime(2022, 1, 2, 3, 4, 5)
    postprocessing.postprocess_and_export(
        spark, sample_dir, str(tmp_path), "late", timestamp, "9.5"
    )
    assert [path.name for path in tmp_path.iterdir()] == [
        "late_2022-01-02-03-04-05_9.5.csv"
    ]


def test_yearly_refresh_matches_full_rebuild_after_inserts_updates_and_deletes(
    spark, tmp_path
):
    full_history = [
        row
        for row in make_edge_case_tables()["phase_history"]
        if row["date"].year >= 2018
    ]
    updated_history = [
        row | {"phase": 0.125} if row["date"] == date(2020, 1, 2) else row
        for row in full_history
    ]
    snapshots = [
        (
            [row for row in full_history if row["date"] < date(2021, 7, 1)],
            ["2019", "2020", "2021", "2022"],
        ),
        (full_history, ["2022"]),
        (full_history + full_history[:50], []),
        (updated_history, ["2021", "2022"]),
        (
            [row for row in updated_history if row["date"].year != 2020],
            ["2021", "2022"],
        ),
    ]
    table = StoredTable(spark, f"{tmp_path}/out/season_stats")
    for history, expected_rewrites in snapshots:
        data_dir, previous_partitions = (
            write_tables(tmp_path, phase_history=history),
            table.parts(),
        )
        refreshed_df = past_stats.asof_stats_yearly_refresh(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert_matches_sql(
            refreshed_df, past_stats_sql.ASOF_STATS_YEARLY_REFRESH, data_dir
        )
        assert [
            partition
            for partition, path in table.parts().items()
            if path != previous_partitions.get(partition)
        ] == expected_rewrites


def test_late_arriving_older_version_does_not_overwrite_newer(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    merged_dir = tmp_path / "merged"
    feed = sorted(
        tables["phase_feed"], key=lambda row: (row["received_at"], row["feed_id"])
    )
    newer_feed_dir = write_tables(
        tmp_path,
        phase_history=tables["phase_history"],
        phase_feed=feed[len(feed) // 2 :],
    )
    loading.history_upsert(spark, newer_feed_dir, str(merged_dir))
    incremental_df = loading.history_upsert(
        spark, write_tables(merged_dir, phase_feed=feed[: len(feed) // 2])
    )
    single_batch_df = loading.history_upsert(spark, awkward_dir)
    assert_same_rows(
        incremental_df.drop("action", "feed_id"),
        single_batch_df.drop("action", "feed_id"),
    )


@pytest.mark.parametrize(
    ("fit", "table"),
    [
        (loading.normal_fit_by_series_month, "norm_params"),
        (loading.gamma_fit_by_series_month, "gamma_params"),
    ],
)
def test_refit_replaces_output_and_archives_previous_file(
    spark, awkward_dir, tmp_path, fit, table
):
    counts = []
    for year in (2017, 2021):
        fit(spark, awkward_dir, str(tmp_path), date(year, 1, 1))
        counts.append(read_table(spark, str(tmp_path), table).count())
    assert (
        counts[0] < counts[1]
        and len(list(tmp_path.glob(f"_superseded-*-{table}.csv"))) == 1
    )


def test_exports_use_explicit_or_best_scoring_corrections(spark, tmp_path):
    values = {4: 0.015, 5: 0.3, 6: 0.1}
    predictions = [
        day(date(year, 1, n), prediction=math.log1p(x))
        for year in (2021, 2022)
        for n, x in values.items()
    ]
    history = [day("2021-01-04", 0.0), day("2021-01-05", 0.75), day("2021-01-06", 0.25)]
    data_dir = write_tables(
        tmp_path, phase_history=history, raw_predictions=predictions
    )
    output_dir = tmp_path / "out"

    def collect_shares(df) -> list[float]:
        return [row.prediction for row in df.orderBy("date").collect()]

    timestamp = datetime(2022, 1, 2)
    tuned_df = postprocessing.tuned_postprocess_export(
        spark, data_dir, str(output_dir), "best", timestamp, [0.02, 0.2]
    )
    assert collect_shares(tuned_df) == pytest.approx(
        [0, 0.75, 0.25]
    ) and tuned_df.first()[4:] == (False, False, False, 0.02, 0.0)
    assert (output_dir / "best_2022-01-02-00-00-00_0.0.csv").is_dir()
    assert (
        StoredTable(spark, f"{output_dir}/recipe_scores").read().distinct().count()
        == 24
    )

    corrections = Corrections(min_max_scale=True, zero_threshold=0.5)
    assert collect_shares(
        postprocessing.postprocess_and_export(spark, data_dir, corrections=corrections)
    ) == [0, 1, 0]
    assert collect_shares(
        postprocessing.tuned_postprocess_export(
            spark, data_dir, corrections=corrections
        )
    ) == [0, 1, 0]


@pytest.mark.parametrize("variant", ["offset", "min_max"])
def test_backtest_applies_corrections_per_year(spark, sample_dir, variant):
    fold_scores_df = scoring.backtest_stored_predictions(
        spark, sample_dir, corrections=CORRECTION_VARIANTS[variant]
    )
    variant_scores_df = scoring.postprocess_variant_scores(
        spark, sample_dir, year=2020
    ).filter(F.col("variant") == variant)
    assert (
        fold_scores_df.filter("fold_year = 2020").first().score
        == variant_scores_df.first().score
    )
