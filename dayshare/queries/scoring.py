"""Forecast evaluation. The score is the root mean squared error (RMSE), weighted by monthly volume and quarter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.operators import backtests, runs, scoring
from dayshare.operators.folds import FOLD_YEARS, describe_folds
from dayshare.operators.postprocess import NO_NEGATIVES, Corrections
from dayshare.plans.run_log import RunLog
from dayshare.plans.stored_predictions import backtest
from dayshare.queries import inputs
from dayshare.sources.tables import read_table
from dayshare.sources.workspace import new_folder

# Candidate zero thresholds. For scale, a uniform share across a month's working days is about 0.045.
THRESHOLDS = (0.0, 0.002, 0.005, 0.01, 0.015, 0.02, 0.03)


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted forecast, and score those with no nulls whose shares sum to 1 in every month."""
    return scoring.validate_and_score(
        inputs.forecasts(spark, data_dir), inputs.history(spark, data_dir)
    )


def forecast_sum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series-months in which a submitted forecast's shares do not sum to 1."""
    return scoring.sum_violations(inputs.forecasts(spark, data_dir))


def score_by_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast by country and quarter, including invalid forecasts."""
    losses = scoring.day_losses(
        inputs.forecasts(spark, data_dir), inputs.history(spark, data_dir)
    )
    loss_totals = scoring.sum_losses(
        losses,
        ["country", F.year("date").alias("year"), F.quarter("date").alias("quarter")],
    )
    return scoring.with_score(loss_totals.filter(F.col("n_scored") > 0)).drop(
        "n_rows", "loss"
    )


def forecast_bias_by_working_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's bias by working day of the month."""
    return scoring.bias_by(
        inputs.forecasts(spark, data_dir), inputs.history(spark, data_dir), "wd"
    )


def worst_series_by_error(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` series that contribute most to each forecast's error."""
    return scoring.worst_series(
        inputs.forecasts(spark, data_dir), inputs.history(spark, data_dir), n
    )


def rolling_origin_folds(
    spark: SparkSession, data_dir: str, years: Sequence[int] = FOLD_YEARS
) -> DataFrame:
    """Summarise the training and validation sets of the yearly folds; use ``folds.split`` to get their rows."""
    return describe_folds(inputs.read_history_days(spark, data_dir, "phase"), years)


def backtest_stored_predictions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    years: Sequence[int] = FOLD_YEARS,
    corrections: Corrections = NO_NEGATIVES,
) -> DataFrame:
    """Post-process and score stored predictions over the yearly folds, and append the result to ``OUT/run_log``."""
    run_log = RunLog(spark, f"{out or new_folder(spark, 'backtest')}/run_log")
    return backtest(
        inputs.predictions(spark, data_dir),
        inputs.history(spark, data_dir),
        run_log,
        years,
        corrections,
    )


def postprocess_variant_scores(
    spark: SparkSession, data_dir: str, year: int = FOLD_YEARS[-1]
) -> DataFrame:
    """Score each post-processing variant on one fold."""
    return _compare_variants(
        spark, data_dir, year, backtests.CORRECTION_VARIANTS
    ).select("variant", "n_scored", "score")


def zero_share_calibration(
    spark: SparkSession, data_dir: str, year: int = FOLD_YEARS[-1]
) -> DataFrame:
    """Compare the predicted and actual fraction of zero-sales days for each post-processing variant on one fold."""
    return _compare_variants(spark, data_dir, year, backtests.CORRECTION_VARIANTS).drop(
        "score"
    )


def zero_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    year: int = FOLD_YEARS[-1],
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Report the score and fraction of zero-sales days for each candidate zero threshold on one fold."""
    variants = {
        float(threshold): Corrections(zero_threshold=threshold)
        for threshold in thresholds
    }
    return _compare_variants(spark, data_dir, year, variants).withColumnRenamed(
        "variant", "threshold"
    )


def _compare_variants(
    spark: SparkSession,
    data_dir: str,
    year: int,
    variants: Mapping[str | float, Corrections],
) -> DataFrame:
    predictions = inputs.predictions(spark, data_dir)
    history = inputs.history(spark, data_dir)
    return backtests.compare_corrections(predictions, history, year, variants)


def last_year_baseline_backtest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = FOLD_YEARS
) -> DataFrame:
    """Score the seasonal naive baseline, which repeats last year's working-day shares."""
    return backtests.score_last_year_forecast(inputs.history(spark, data_dir), years)


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged runs from newest to oldest, with the mean and standard deviation of their fold errors."""
    return runs.newest_first(read_table(spark, data_dir, "run_log"))


def best_run_per_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged hyperparameters for each feature set."""
    return runs.best_per_feature_set(read_table(spark, data_dir, "run_log"))
