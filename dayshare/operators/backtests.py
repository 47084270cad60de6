"""Backtests that require no training: scoring stored predictions and a seasonal naive baseline."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions import metric
from dayshare.functions.windows import partition_window
from dayshare.keys import DAY_KEYS, SERIES_MONTH_KEYS
from dayshare.operators import postprocess as post
from dayshare.operators.folds import FOLD_YEARS, before_year, in_years, per_fold
from dayshare.operators.lags import with_working_day_lags
from dayshare.operators.panel import deduplicate_days
from dayshare.operators.past_stats import past_mean_table
from dayshare.operators.pool import Pool
from dayshare.operators.scoring import with_labels

CORRECTION_VARIANTS = {
    "plain": post.NO_CORRECTIONS,
    "threshold": post.NO_NEGATIVES,
    "min_max": post.MIN_MAX,
    "absolute_minimum": post.ABSOLUTE_MINIMUM,
    "offset": post.OFFSET_NO_NEGATIVES,
}


def predictions_to_shares(
    predictions: DataFrame, history: DataFrame, corrections: post.Corrections
) -> DataFrame:
    """Convert raw log-scale predictions to shares, fitting any offsets on the raw ``history`` rows."""
    days = deduplicate_days(predictions)
    if corrections.subtract_offset:
        days = post.with_zero_offset(
            days, deduplicate_days(history.select(*DAY_KEYS, "phase"))
        )
    return post.postprocess(days, corrections)


def score_stored_predictions(
    predictions: DataFrame,
    history: DataFrame,
    years: Sequence[int] = FOLD_YEARS,
    corrections: post.Corrections = post.NO_NEGATIVES,
) -> DataFrame:
    """Convert log-scale predictions to shares and score each fold year.

    ``zero_months`` counts the series-months with no positive share. Each year is corrected
    independently, using its own minimum and maximum and offsets fitted on earlier years.
    """

    def compute_shares(year: int) -> DataFrame:
        return predictions_to_shares(
            predictions.filter(in_years(year)),
            history.filter(before_year(year)),
            corrections,
        )

    shares = reduce(DataFrame.unionByName, map(compute_shares, years))
    month_window = partition_window(*SERIES_MONTH_KEYS)
    is_zero_month_start = (F.max("prediction").over(month_window) == 0) & (
        F.col("date") == F.min("date").over(month_window)
    )
    labelled_df = with_labels(
        shares.withColumn("opens_zero_month", is_zero_month_start),
        history.filter(in_years(*years)),
    )
    return per_fold(
        labelled_df,
        years,
        zero_months=F.count_if("opens_zero_month"),
        n_scored=F.count("phase"),
        score=metric.score(F.col("prediction")),
    )


def compare_corrections(
    predictions: DataFrame,
    history: DataFrame,
    year: int,
    variants: Mapping[str | float, post.Corrections] = CORRECTION_VARIANTS,
) -> DataFrame:
    """Score one year's predictions under several correction variants in a single pass.

    Returns the score of each ``variant``, plus the fraction of scored days with zero predicted
    sales (``predicted_zero_share``) and with zero actual sales (``actual_zero_share``).
    """
    year_df = predictions.filter(in_years(year))
    days = deduplicate_days(year_df)
    if any(corrections.subtract_offset for corrections in variants.values()):
        days = post.with_zero_offset(
            days,
            deduplicate_days(
                history.filter(before_year(year)).select(*DAY_KEYS, "phase")
            ),
        )
    variant_columns = {
        f"_{index}": post.apply_corrections(
            days if corrections.subtract_offset else year_df, corrections
        )
        for index, corrections in enumerate(variants.values())
    }
    shares = days.withColumns(variant_columns).withColumns(
        {name: post.monthly_share(F.col(name)) for name in variant_columns}
    )

    def zero_share(name: str) -> Column:
        return F.try_divide(
            F.count_if((F.col(name) == 0) & F.col("phase").isNotNull()),
            F.count("phase"),
        )

    variant_metrics = [
        F.struct(
            F.lit(variant).alias("variant"),
            F.count("phase").alias("n_scored"),
            metric.score(F.col(name)).alias("score"),
            zero_share(name).alias("predicted_zero_share"),
            zero_share("phase").alias("actual_zero_share"),
        )
        for variant, name in zip(variants, variant_columns)
    ]
    labelled_df = with_labels(shares, history.filter(in_years(year)))
    return labelled_df.agg(F.array(*variant_metrics).alias("verdicts")).select(
        F.inline("verdicts")
    )


def last_year_forecast(days: DataFrame) -> DataFrame:
    """Add a seasonal naive ``prediction`` from last year's share for the same working day.

    Where that is missing (``is_fallback``), fall back to the working day's mean across all series
    in earlier years.
    """
    lagged_df = Pool(days).join(
        with_working_day_lags(days, years=1),
        past_mean_table(days, ["wd"]),
        ["wd", "year"],
    )
    prediction = F.greatest(F.coalesce("phase_wd_1", "past_mean"), F.lit(0.0))
    return post.normalise(
        lagged_df.select(
            *days.columns,
            F.col("phase_wd_1").isNull().alias("is_fallback"),
            prediction.alias("prediction"),
        )
    )


def score_last_year_forecast(
    history: DataFrame, years: Sequence[int] = FOLD_YEARS
) -> DataFrame:
    """Score :func:`last_year_forecast` for each fold year as a baseline for model comparison."""
    days = deduplicate_days(
        history.filter(before_year(max(years) + 1)).select(
            *DAY_KEYS, "wd", "phase", "monthly"
        )
    )
    prediction = F.col("prediction")
    return per_fold(
        last_year_forecast(days).filter(F.col("year").isin(*years)),
        years,
        n_rows=F.count("*"),
        n_fallback=F.count_if("is_fallback"),
        n_scored=F.count(metric.loss(prediction)),
        score=metric.score(prediction),
    )
