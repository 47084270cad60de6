"""Tests for sketches, sampling, distribution fits and reshaping against brute-force calculations."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from dayshare.keys import DAY_KEYS, SEASON_KEYS, SERIES_MONTH_KEYS
from dayshare.operators import sketches
from dayshare.operators.fits import fit_gamma
from dayshare.operators.ranking import sample_days
from dayshare.queries import exploration, inputs, loading, past_stats, postprocessing
from dayshare.queries.shared_sql import PANEL
from tests.building import day, make_days_df, make_history_df, write_tables
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request, monkeypatch) -> str:
    """Return an input directory, lowering TASKS_PER_MERGE to exercise both sketch merge levels."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 1)
    return request.getfixturevalue(request.param)


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def read_labelled_days(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(
        f"SELECT country, brand, date, year, month, phase FROM {PANEL} WHERE phase IS NOT NULL",
        data_dir,
    )


def assert_approx_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + 0.001) * len(values) + 1


def test_approx_medians_of_prior_years_are_within_rank_tolerance(spark, data_dir):
    panel_pdf = sql_to_pandas(
        f"SELECT country, dayweek, wd, year, phase FROM {PANEL}", data_dir
    )
    prior_phases = {
        (dimension, str(value), year): group.phase[group.year < year].dropna()
        for dimension in ("country", "dayweek", "wd")
        for value, group in panel_pdf.groupby(dimension)
        for year in group.year.unique()
    }
    actual = {
        tuple(row[:3]): row
        for row in past_stats.asof_median_approx(spark, data_dir).collect()
    }
    assert set(actual) == {key for key, phases in prior_phases.items() if len(phases)}
    for key, row in actual.items():
        assert row.n == len(prior_phases[key])
        assert_approx_quantile(row.approx_median, prior_phases[key], 0.5)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    groups = (
        sql_to_pandas(
            "SELECT wd, phase FROM phase_history WHERE phase IS NOT NULL", data_dir
        )
        .groupby("wd")
        .phase
    )
    actual = {
        row.wd: row
        for row in exploration.phase_quartiles_approx(spark, data_dir).collect()
    }
    assert set(actual) == set(groups.groups)
    for wd, phases in groups:
        row = actual[wd]
        assert (row.n, row.min_phase, row.max_phase) == (
            len(phases),
            phases.min(),
            phases.max(),
        )
        assert row.q1 <= row.median <= row.q3
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_approx_quantile(row[name], phases, probability)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT coalesce(year(date)::TEXT, 'all') AS period, count(*) AS n_rows, count(DISTINCT brand) AS n_brands,
               count(DISTINCT country) AS n_countries, count(DISTINCT (country, brand)) AS n_series
        FROM phase_history GROUP BY ROLLUP (year(date))"""
    expected = {row["period"]: row for row in run_sql(sql, data_dir).to_pylist()}
    actual = {
        row.period: row
        for row in exploration.distinct_counts_approx(spark, data_dir).collect()
    }
    assert set(actual) == set(expected)
    for period, row in actual.items():
        assert row.n_rows == expected[period]["n_rows"]
        for name in ("n_brands", "n_countries", "n_series"):
            assert row[name] == pytest.approx(expected[period][name], rel=0.05)


def test_sample_returns_distinct_input_rows_and_depends_only_on_seed(
    spark, awkward_dir
):
    history_df = inputs.history(spark, awkward_dir)
    sample_df = exploration.random_row_sample(spark, awkward_dir)
    assert len(set(sample_df.collect()) & set(history_df.collect())) == 5
    assert_same_rows(
        sample_days(history_df.distinct().repartition(3), 5, exploration.SEED),
        sample_df,
    )
    assert set(
        exploration.random_row_sample(spark, awkward_dir, seed=1).collect()
    ) != set(sample_df.collect())


def test_sample_returns_all_distinct_days_despite_many_duplicates(spark):
    history_df = make_history_df(
        spark, [day("2021-01-04")] * 3000 + [day("2021-01-05"), day("2021-01-06")]
    )
    assert sample_days(history_df, 5, seed=1).count() == 3


def test_sample_is_not_biased_by_row_order_or_duplicates(spark):
    rows = [
        day(date(2016, 1, 1) + timedelta(offset), wd=offset // 500)
        for offset in range(2000)
    ]
    sample_df = sample_days(make_history_df(spark, rows + rows[:500] * 9), 400, seed=1)
    counts = Counter(row.wd for row in sample_df.collect())
    assert [counts[bucket] for bucket in range(4)] == pytest.approx([100] * 4, abs=30)


def test_each_sampled_spike_has_histogram_of_its_series(spark, awkward_dir):
    days_pdf = read_labelled_days(awkward_dir)
    spikes = (
        exploration.spike_series_histograms(spark, awkward_dir)
        .toPandas()
        .sort_values("bin")
    )
    spikes = spikes.groupby(["country", "brand", "spike_date"])
    assert len(spikes) == 5
    for (country, brand, spike_date), bins in spikes:
        series_pdf = days_pdf[(days_pdf.country == country) & (days_pdf.brand == brand)]
        assert series_pdf.phase[series_pdf.date == spike_date].item() > 0.7
        counts, edges = np.histogram(series_pdf.phase[series_pdf.phase >= 0], 100)
        assert list(bins.n_rows) == list(counts)
        assert [*bins.bin_low, bins.bin_high.max()] == pytest.approx(list(edges))


def test_histogram_range_is_widened_for_single_value_series(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, phase_history=[day("2021-01-04", 1.0), day("2021-02-04", -0.5)]
    )
    bins = sorted(
        exploration.spike_series_histograms(spark, data_dir).collect(),
        key=lambda row: row.bin,
    )
    assert (bins[0].bin_low, bins[-1].bin_high) == (0.5, 1.5)
    assert [row.bin for row in bins if row.n_rows] == [50]
    assert exploration.spike_series_histograms(spark, data_dir, above=1.0).count() == 0


def fit_gamma_shape(values: np.ndarray) -> float:
    """Estimate the gamma shape by bisection on the numerical derivative of the log-likelihood."""

    def log_likelihood(shape: float) -> float:
        return (
            (shape - 1) * np.log(values).mean()
            - shape * (1 + math.log(values.mean() / shape))
            - math.lgamma(shape)
        )

    low, high = 1e-4, 1e5
    for _ in range(50):
        mid = math.sqrt(low * high)
        low, high = (
            (mid, high)
            if log_likelihood(mid * 1.0001) > log_likelihood(mid / 1.0001)
            else (low, mid)
        )
    return low


def test_gamma_fits_maximise_likelihood(spark, awkward_dir):
    days_pdf = read_labelled_days(awkward_dir)
    phases_by_season = (
        days_pdf[(days_pdf.year < 2021) & (days_pdf.phase > 0)]
        .groupby(list(SEASON_KEYS))
        .phase
    )
    actual = {
        tuple(row[:3]): row
        for row in loading.gamma_fit_by_series_month(spark, awkward_dir).collect()
    }
    assert set(actual) == set(phases_by_season.groups)
    for season_key, phases in phases_by_season:
        fit = actual[season_key]
        assert fit.n == len(phases)
        if phases.nunique() == 1:
            assert (fit.shape, fit.scale) == (None, None)
        else:
            assert fit.shape == pytest.approx(
                fit_gamma_shape(phases.to_numpy()), rel=1e-7
            )
            assert fit.shape * fit.scale == pytest.approx(phases.mean())


def test_gamma_fits_converge_for_extreme_dispersion(spark):
    phases_by_brand = {
        "wide": [1e-200, 1e-9, 2.0],
        "narrow": [0.1, 0.105, 0.11],
        "equal": [0.1, 0.1, 0.1000001],
    }
    rows = [
        day(date(2020, 1, n), phase, brand=brand)
        for brand, phases in phases_by_brand.items()
        for n, phase in enumerate(phases, 1)
    ]
    assert {
        fit.brand: fit.shape for fit in fit_gamma(make_days_df(spark, rows)).collect()
    } == {
        "wide": pytest.approx(
            fit_gamma_shape(np.array(phases_by_brand["wide"])), rel=1e-7
        ),
        "narrow": pytest.approx(
            fit_gamma_shape(np.array(phases_by_brand["narrow"])), rel=1e-7
        ),
        "equal": None,
    }


def test_reshape_maps_prediction_ranks_to_historical_season_quantiles(
    spark, awkward_dir
):
    days_pdf = read_labelled_days(awkward_dir)
    raw_pdf = sql_to_pandas(
        "SELECT DISTINCT *, year(date) AS year, month(date) AS month FROM raw_predictions",
        awkward_dir,
    )
    reshaped_pdf = postprocessing.prediction_distribution_reshape(
        spark, awkward_dir
    ).toPandas()
    joined_pdf = raw_pdf.rename(columns={"prediction": "raw"}).merge(
        reshaped_pdf, on=list(DAY_KEYS), validate="one_to_one"
    )
    assert len(joined_pdf) == len(raw_pdf) and set(joined_pdf.fitted_on) == {
        "season",
        "panel",
    }
    for (country, brand, year, month), group in joined_pdf.groupby(
        list(SERIES_MONTH_KEYS)
    ):
        non_null_pdf = group.dropna(subset="raw").sort_values("raw")
        assert (
            non_null_pdf.prediction.is_monotonic_increasing
            and group.prediction.min() >= 0
        )
        assert group.prediction.sum() == pytest.approx(1) or not group.prediction.any()
        season_pdf = days_pdf[
            (days_pdf.country == country)
            & (days_pdf.brand == brand)
            & (days_pdf.month == month)
        ]
        prior_phases = season_pdf.phase[season_pdf.year < year]
        assert set(group.fitted_on) == {"season" if len(prior_phases) else "panel"}
        prior_phases = (
            prior_phases if len(prior_phases) else days_pdf.phase[days_pdf.year < year]
        )
        quantiles = np.quantile(
            prior_phases.clip(lower=0),
            (non_null_pdf.raw.rank() - 0.5) / len(non_null_pdf),
        )
        expected = (
            quantiles / quantiles.sum() if quantiles.any() else non_null_pdf.plain_share
        )
        assert list(non_null_pdf.prediction) == pytest.approx(list(expected))


def test_reshape_is_deterministic(spark, sample_dir):
    assert_same_rows(
        *(
            postprocessing.prediction_distribution_reshape(spark, sample_dir)
            for _ in range(2)
        )
    )


def test_reshaped_shares_are_closer_to_observed_distribution(spark, sample_dir):
    reshaped_pdf = postprocessing.prediction_distribution_reshape(
        spark, sample_dir
    ).toPandas()
    joined_pdf = reshaped_pdf.merge(read_labelled_days(sample_dir), on=list(DAY_KEYS))
    observed = np.sort(joined_pdf.phase)
    baseline_error, reshaped_error = (
        np.abs(np.sort(joined_pdf[name]) - observed).mean()
        for name in ("plain_share", "prediction")
    )
    assert reshaped_error < baseline_error / 2


def test_reshape_falls_back_to_plain_shares_without_history(spark, tmp_path):
    predictions = [
        day("2022-01-03", prediction=math.log(2)),
        day("2022-01-04", prediction=math.log(4)),
    ]
    data_dir = write_tables(tmp_path, phase_history=[], raw_predictions=predictions)
    actual = (
        postprocessing.prediction_distribution_reshape(spark, data_dir)
        .orderBy("date")
        .collect()
    )
    assert [(row.fitted_on, round(row.prediction, 9)) for row in actual] == [
        ("nothing", 0.25),
        ("nothing", 0.75),
    ]
