"""Jobs that export and backtest stored predictions without retraining."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.operators import postprocess as post
from dayshare.operators.backtests import (
    compare_corrections,
    score_stored_predictions,
    predictions_to_shares,
)
from dayshare.operators.folds import FOLD_YEARS
from dayshare.plans.run_log import RunLog
from dayshare.sources.csv_files import export_forecast
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import create_small_dataframe

HORIZON_START = date(2022, 1, 1)

# Report schema: post-processing corrections in the order they are applied, followed by the score.
RECIPE_COLUMNS = {
    "use_offset": "boolean",
    "min_max": "boolean",
    "absolute_minimum": "boolean",
    "threshold": "double",
    "score": "double",
}


def export_predictions(
    predictions: DataFrame,
    history: DataFrame,
    output_dir: str,
    name: str,
    timestamp: datetime,
    score: float | str,
    corrections: post.Corrections = post.OFFSET_NO_NEGATIVES,
    start_date: date = HORIZON_START,
) -> str:
    """Convert log-scale predictions on or after ``start_date`` to shares, export them, and return the file name."""
    shares = predictions_to_shares(
        predictions.filter(F.col("date") >= start_date), history, corrections
    )
    return export_forecast(shares, output_dir, name, timestamp, score)


def list_recipes(thresholds: Sequence[float]) -> list[post.Corrections]:
    """Build the parameter grid of corrections and thresholds (including no threshold), simpler options first."""
    threshold_options = [
        None,
        *sorted(
            {float(threshold) for threshold in thresholds if threshold is not None}
        ),
    ]
    return [
        post.Corrections(*params)
        for params in product(
            (False, True), (False, True), (False, True), threshold_options
        )
    ]


def export_best_recipe(
    predictions: DataFrame,
    history: DataFrame,
    configs: Sequence[post.Corrections],
    output_dir: str,
    name: str,
    timestamp: datetime,
    year: int = FOLD_YEARS[-1],
) -> tuple[str, dict]:
    """Score all configs on one fold in a single pass, and export the horizon using the first with the lowest score.

    Returns the file name and the best config. All scores are written to ``OUTPUT_DIR/recipe_scores`` under that name.
    """
    scores_df = compare_corrections(
        predictions, history, year, dict(enumerate(configs))
    )
    scores = [
        score for _, score in sorted(scores_df.select("variant", "score").collect())
    ]
    results = [
        dict(zip(RECIPE_COLUMNS, (*astuple(config), score)))
        for config, score in zip(configs, scores)
    ]
    best_index = min(
        range(len(configs)), key=lambda i: (scores[i] is None, scores[i] or 0)
    )

    spark = predictions.sparkSession
    schema = ", ".join(map(" ".join, RECIPE_COLUMNS.items()))
    file_name = export_predictions(
        predictions,
        history,
        output_dir,
        name,
        timestamp,
        scores[best_index],
        configs[best_index],
    )
    report = create_small_dataframe(spark, results, schema).withColumn(
        "export", F.lit(file_name)
    )
    StoredTable(spark, f"{output_dir}/recipe_scores").write(
        report, file_name.removesuffix(".csv")
    )
    return file_name, results[best_index]


def backtest(
    predictions: DataFrame,
    history: DataFrame,
    run_log: RunLog,
    years: Sequence[int] = FOLD_YEARS,
    corrections: post.Corrections = post.NO_NEGATIVES,
) -> DataFrame:
    """Score the predictions for each fold year and log the results."""
    fold_scores = score_stored_predictions(predictions, history, years, corrections)
    return run_log.append_folds(fold_scores, "backtest of stored predictions")
