"""Tests for profiling queries on small tables with hand-computed expected results."""

from datetime import datetime

import pytest

from dayshare.queries import exploration, scoring
from tests.building import day, write_tables

# Quartiles 2, 3 and 4 put the IQR fences at -1 and 7, so 100 is the only outlier.
VALUES_WITH_OUTLIER = [1.0, 2.0, 3.0, 4.0, 100.0]
OUTLIER_BOX_STATS = (5, 22.0, 2.0, 3.0, 4.0, 1.0, 4.0, 1)

# Q3 is 2 and the upper fence is 5. No phase lies between them, so the upper whisker stays at Q3.
MOSTLY_ZERO_VALUES = [0.0, 0.0, 0.0, 8.0, None]
MOSTLY_ZERO_BOX_STATS = (4, 2.0, 0.0, 0.0, 2.0, 0.0, 2.0, 1)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_exploration_report_profiles_history_and_horizon(spark, tmp_path):
    history = [
        *[day("2021-01-04", 1.5, "Brennovak", "A")] * 2,
        day("2021-01-04", None, "Calvessim", "A", hospital_rate=None),
        day("2021-01-04", 0.1, "X", "a", hospital_rate=None),
    ]
    horizon = [
        day("2022-01-04", None, *series_key)
        for series_key in (("Brennovak", "A"), ("Brennovak", "B"), ("X", "A"))
    ]
    data_dir = write_tables(tmp_path, phase_history=history, phase_horizon=horizon)
    assert collect_sorted(exploration.exploration_report(spark, data_dir)) == [
        ("history", 4, 2, 3, 3, 1, 1, 2, 1, 2, 2, True),
        ("horizon", 3, 2, 2, 3, 1, 0, 2, 2, 0, 0, None),
    ]


def test_audit_reports_only_invalid_months(spark, tmp_path):
    valid_rows = [day("2021-01-04", 0.25), day("2021-01-05", 0.75005)]
    rows_with_duplicates = [day("2021-02-01", 1.5)] * 3 + [
        day("2021-02-02", -0.5, wd=1, monthly=7.0)
    ]
    rows_with_nulls = [day("2021-03-01", None, monthly=None)]
    data_dir = write_tables(
        tmp_path,
        phase_history=[
            *valid_rows,
            *rows_with_duplicates,
            *rows_with_nulls,
            day("2021-04-01", 0.9998),
        ],
    )
    assert collect_sorted(exploration.history_month_audit(spark, data_dir)) == [
        ("X", "A", 2021, 2, 2, 1, 0, 1, 1, 2, True),
        ("X", "A", 2021, 3, 0, 0, 1, 0, 0, 0, False),
        ("X", "A", 2021, 4, 0, 0, 0, 0, 0, 1, False),
    ]


def test_box_plot_stats_by_day_and_month_progress(spark, tmp_path):
    mondays = [
        day("2021-01-04", phase, brand=str(phase), wd=1, wd_perc=0.1)
        for phase in VALUES_WITH_OUTLIER
    ]
    fridays = [
        day("2021-01-08", phase, brand=str(phase), wd=5, wd_perc=0.4)
        for phase in MOSTLY_ZERO_VALUES
    ]
    data_dir = write_tables(
        tmp_path,
        phase_history=[*mondays, *fridays, day("2021-01-28", None, wd_perc=1.0)],
    )
    assert collect_sorted(exploration.phase_box_by_day(spark, data_dir)) == [
        ("dayweek", 0, *OUTLIER_BOX_STATS),
        ("dayweek", 4, *MOSTLY_ZERO_BOX_STATS),
        ("wd", 1, *OUTLIER_BOX_STATS),
        ("wd", 5, *MOSTLY_ZERO_BOX_STATS),
    ]
    # The bins are 0.03 wide, and 0.4 is the upper edge of bin 10.
    assert collect_sorted(exploration.phase_box_by_month_progress(spark, data_dir)) == [
        (1, *OUTLIER_BOX_STATS),
        (10, *MOSTLY_ZERO_BOX_STATS),
    ]


def test_selects_best_run_per_feature_set(spark, tmp_path):
    def make_run(
        run_id: int, feature_flags: list | None, errors: list | None, **model_params
    ) -> dict:
        record = {
            "run_id": run_id,
            "logged_at": datetime(2022, 1, 1),
            "model_params": model_params or None,
        }
        return record | {"preprocessing_params": feature_flags, "errors": errors}

    runs = [
        make_run(1, ["b", "a"], [0.5, 0.5]),
        make_run(3, ["a", "b", "a", None], [0.25, 0.25]),
        *[make_run(2, ["a", "b"], [0.125, 0.375], n_estimators=300, learning_rate=0.1)]
        * 2,
        make_run(4, ["a", "b"], [0.75]),
        make_run(5, ["a", "b"], [0.0, None]),
        make_run(6, None, [0.0]),
        make_run(7, ["B"], []),
    ]
    assert collect_sorted(
        scoring.best_run_per_feature_set(spark, write_tables(tmp_path, run_log=runs))
    ) == [
        ("a,b", 1, 1, 4, 750.0, None, None, None),
        ("a,b", 2, 3, 2, pytest.approx(250.0), 300, None, 0.1),
    ]
