"""Convert stored log-scale predictions into shares that sum to 1 in every series-month."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.keys import DAY_KEYS
from dayshare.operators import postprocess as post
from dayshare.operators.panel import deduplicate_days
from dayshare.operators.reshape import reshape
from dayshare.operators.scoring import coverage_gaps
from dayshare.plans.run_log import utc_now
from dayshare.plans.stored_predictions import (
    HORIZON_START,
    RECIPE_COLUMNS,
    list_recipes,
    export_best_recipe,
    export_predictions,
)
from dayshare.queries import inputs
from dayshare.sources.csv_files import read_export
from dayshare.sources.workspace import new_folder


def _compute_shares(
    spark: SparkSession,
    data_dir: str,
    corrections: post.Corrections,
    value: str = "prediction",
) -> DataFrame:
    """Return normalised shares, plus the unnormalised corrected values if ``value`` names a separate column."""
    predictions = inputs.predictions(spark, data_dir)
    corrected_df = deduplicate_days(predictions).withColumn(
        value, post.apply_corrections(predictions, corrections)
    )
    return post.normalise(corrected_df, value).select(
        *DAY_KEYS, *dict.fromkeys([value, "prediction"])
    )


def postprocess_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise predictions to monthly shares with no further correction; negative shares are kept."""
    return _compute_shares(spark, data_dir, post.NO_CORRECTIONS)


def postprocess_zero_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 0.0
) -> DataFrame:
    """Set predictions below ``threshold`` to zero, then normalise to monthly shares."""
    return _compute_shares(spark, data_dir, post.Corrections(zero_threshold=threshold))


def postprocess_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all predictions to [0, 1], then normalise to monthly shares."""
    return _compute_shares(spark, data_dir, post.MIN_MAX, "scaled")


def postprocess_absolute_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift predictions up by the absolute value of their global minimum, then normalise to monthly shares."""
    return _compute_shares(spark, data_dir, post.ABSOLUTE_MINIMUM, "lifted")


def zero_quantile_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the phase threshold below which a prediction counts as zero sales, per series and calendar month."""
    return post.fit_zero_offsets(inputs.read_history_days(spark, data_dir, "phase"))


def prediction_distribution_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map predictions onto the phase distribution of prior years so that their spread matches the actuals."""
    predictions = deduplicate_days(inputs.predictions(spark, data_dir))
    history = inputs.read_history_days(spark, data_dir, "phase")
    return reshape(predictions, history).select(
        *DAY_KEYS, "fitted_on", "plain_share", "prediction"
    )


def prediction_coverage_gaps(
    spark: SparkSession, data_dir: str, start: date = HORIZON_START
) -> DataFrame:
    """Report missing and extra prediction days relative to the forecast horizon, as a pre-export check."""
    predictions = inputs.predictions(spark, data_dir).filter(F.col("date") >= start)
    return coverage_gaps(inputs.horizon(spark, data_dir), predictions)


def postprocess_and_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    name: str = "submission",
    timestamp: datetime | None = None,
    score: str = "0.0",
    corrections: post.Corrections = post.OFFSET_NO_NEGATIVES,
) -> DataFrame:
    """Export the horizon's corrected shares as ``NAME_TIMESTAMP_SCORE.csv``, then read back and return the export."""
    out = out or new_folder(spark, "exports")
    predictions = inputs.predictions(spark, data_dir)
    history = inputs.history(spark, data_dir)
    file_name = export_predictions(
        predictions, history, out, name, timestamp or utc_now(), score, corrections
    )
    return read_export(spark, f"{out}/{file_name}")


def tuned_postprocess_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    name: str = "tuned_submission",
    timestamp: datetime | None = None,
    thresholds: Sequence[float] = (0.0, 0.01, 0.02),
    corrections: post.Corrections | None = None,
) -> DataFrame:
    """Export the horizon's shares with the combination of corrections that scores best on the last fold.

    The grid search always includes a no-threshold option. If ``corrections`` is set, it is the only candidate.
    Reads back and returns the export, with the best configuration and its score added to every row.
    """
    out = out or new_folder(spark, "exports")
    candidates = [corrections] if corrections else list_recipes(thresholds)
    predictions = inputs.predictions(spark, data_dir)
    history = inputs.history(spark, data_dir)
    file_name, best_config = export_best_recipe(
        predictions, history, candidates, out, name, timestamp or utc_now()
    )
    config_columns = {
        column: F.lit(best_config[column]).cast(dtype)
        for column, dtype in RECIPE_COLUMNS.items()
    }
    return read_export(spark, f"{out}/{file_name}").withColumns(config_columns)
