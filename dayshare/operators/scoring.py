"""Validate and score forecasts against the labelled history.

Submitted forecasts are not deduplicated: every row counts, because a duplicate day is an
error that the monthly sum check should detect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayshare.functions import metric
from dayshare.keys import DAY_KEYS, SERIES_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.panel import with_year_and_month
from dayshare.operators.tasks import (
    spread,
    repartition_if_balanced,
    compute_partition_count,
)
from dayshare.sources.schemas import require_columns

FORECAST_NAME_COLUMN = "forecast_name"


class InvalidForecast(ValueError):
    """Raised when a forecast has null predictions or months that do not sum to 1."""


def labels(history: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per day with non-null ``phase`` and ``monthly``, plus the requested attributes."""
    label_columns = ["phase", "monthly", *attributes]
    require_columns(history, [*DAY_KEYS, *label_columns], "history")
    labelled_df = history.filter(
        F.col("phase").isNotNull() & F.col("monthly").isNotNull()
    )
    n_partitions = compute_partition_count(history)
    labels_df = (
        repartition_if_balanced(labelled_df, DAY_KEYS, n_partitions)
        .groupBy(*DAY_KEYS)
        .agg(*[F.max(name).alias(name) for name in label_columns])
    )
    return spread(labels_df, DAY_KEYS, n_partitions)


def with_labels(
    days: DataFrame, history: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Left join ``phase``, ``monthly`` and the requested attributes; all are null for unlabelled days."""
    return days.join(labels(history, attributes), list(DAY_KEYS), "left")


def day_losses(
    forecasts: DataFrame, history: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_scored``, mean ``prediction`` and total ``loss`` per forecast and day.

    The result includes the labels and the requested history attributes. Rows are pre-aggregated
    to count, mean and variance, which determine the sum of squared errors, so the join has one row
    per forecast and day regardless of duplicates. The history is filtered to the forecasts' date
    range before the shuffle.
    """
    require_columns(
        forecasts, [FORECAST_NAME_COLUMN, *DAY_KEYS, "prediction"], "forecasts"
    )
    min_date, max_date = (
        forecasts.agg(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    return day_losses_from_labels(
        forecasts,
        labels(history.filter(F.col("date").between(min_date, max_date)), attributes),
    )


def day_losses_from_labels(forecasts: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute :func:`day_losses` from precomputed :func:`labels`, including ``null_predictions`` per day."""
    daily_stats = forecasts.groupBy(FORECAST_NAME_COLUMN, *DAY_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count("prediction").alias("n"),
        F.sum("prediction").alias("sum_pred"),
        F.avg("prediction").alias("prediction"),
        F.var_pop("prediction").alias("variance"),
    )
    loss = F.col("n") * (
        metric.loss(F.col("prediction")) + F.col("variance") * metric.error_weight()
    )
    n_scored = F.when(F.col("phase").isNotNull(), F.col("n")).otherwise(0)
    metric_columns = {
        "n_scored": n_scored,
        "loss": loss,
        "null_predictions": F.col("n_rows") - F.col("n"),
    }
    return (
        daily_stats.join(labels_df, list(DAY_KEYS), "left")
        .withColumns(metric_columns)
        .drop("n", "variance")
    )


def sum_losses(
    losses: DataFrame, group_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Sum ``n_rows``, ``n_scored`` and ``loss`` by forecast and ``group_columns``."""
    return losses.groupBy(FORECAST_NAME_COLUMN, *group_columns).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_scored", "loss")]
    )


def with_score(loss_totals: DataFrame) -> DataFrame:
    """Add an unrounded ``score`` column computed from aggregated losses."""
    return loss_totals.withColumn(
        "score", metric.root_mean_loss(F.col("loss"), F.col("n_scored"))
    )


def month_sums(forecasts: DataFrame) -> DataFrame:
    """Compute the row count, distinct day count and prediction sum per forecast and series-month."""
    require_columns(
        forecasts, [FORECAST_NAME_COLUMN, *DAY_KEYS, "prediction"], "forecasts"
    )
    return (
        with_year_and_month(forecasts)
        .groupBy(FORECAST_NAME_COLUMN, *SERIES_MONTH_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            _count_days(F.bit_or(_day_bit())).alias("n_days"),
            F.coalesce(F.sum("prediction"), F.lit(0.0)).alias("sum_pred"),
        )
    )


def sum_violations(forecasts: DataFrame) -> DataFrame:
    """Return each forecast's series-months whose shares do not sum to 1."""
    return month_sums(forecasts).filter(~metric.sums_to_one(F.col("sum_pred")))


def validate_and_score(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Validate and score each forecast independently. Invalid forecasts get a null score."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_rows", "null_predictions", "n_scored", "loss", "sum_pred")
    ]
    monthly_totals = (
        with_year_and_month(day_losses(forecasts, history))
        .groupBy(FORECAST_NAME_COLUMN, *SERIES_MONTH_KEYS)
        .agg(*sum_exprs)
    )
    invalid_month_count = F.count_if(~metric.sums_to_one(F.col("sum_pred"))).alias(
        "bad_months"
    )
    is_valid = (F.col("null_predictions") == 0) & (F.col("bad_months") == 0)
    return with_score(
        monthly_totals.groupBy(FORECAST_NAME_COLUMN).agg(
            *sum_exprs, invalid_month_count
        )
    ).select(
        FORECAST_NAME_COLUMN,
        "n_rows",
        "null_predictions",
        "bad_months",
        is_valid.alias("valid"),
        "n_scored",
        F.when(is_valid, F.round("score", metric.SCORE_DECIMALS)).alias("score"),
    )


def score_or_fail(df: DataFrame) -> float | None:
    """Score a single forecast with ``phase`` and ``monthly`` columns; raise :class:`InvalidForecast` if invalid."""
    require_columns(df, [*DAY_KEYS, "phase", "monthly", "prediction"], "forecast")
    result = validate_and_score(
        df.withColumn(FORECAST_NAME_COLUMN, F.lit("forecast")), df
    ).first()
    if result and not result.valid:
        raise InvalidForecast(
            f"{result.bad_months} series-months do not sum to 1 and {result.null_predictions} predictions are null"
        )
    return result.score if result else None


def worst_series(forecasts: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` series by loss for each forecast, with their share of its total loss."""
    series_losses = sum_losses(day_losses(forecasts, history), SERIES_KEYS).filter(
        F.col("n_scored") > 0
    )
    loss_totals = series_losses.groupBy(FORECAST_NAME_COLUMN).agg(
        F.sum("loss").alias("total")
    )
    # Spark applies the top-n limit map-side, before the shuffle for this window.
    loss_window = Window.partitionBy(FORECAST_NAME_COLUMN).orderBy(
        F.desc("loss"), *SERIES_KEYS
    )
    top_losses = series_losses.withColumn(
        "position", F.row_number().over(loss_window)
    ).filter(F.col("position") <= n)
    return top_losses.join(loss_totals, FORECAST_NAME_COLUMN).select(
        FORECAST_NAME_COLUMN,
        "position",
        *SERIES_KEYS,
        "n_scored",
        "loss",
        F.try_divide("loss", "total").alias("loss_share"),
    )


def bias_by(forecasts: DataFrame, history: DataFrame, attribute: str) -> DataFrame:
    """Compare mean predicted and actual shares, grouped by forecast and a history attribute.

    A positive ``bias`` means the forecast overestimates the share for days with that attribute value.
    """
    scored_df = day_losses(forecasts, history, [attribute]).filter(
        F.col("n_scored") > 0
    )
    n_scored = F.sum("n_scored")
    mean_phase, mean_prediction = (
        F.sum(F.col("n_scored") * F.col(name)) / n_scored
        for name in ("phase", "prediction")
    )
    return scored_df.groupBy(FORECAST_NAME_COLUMN, attribute).agg(
        n_scored.alias("n_scored"),
        mean_phase.alias("mean_phase"),
        mean_prediction.alias("mean_prediction"),
        (mean_prediction - mean_phase).alias("bias"),
        metric.root_mean_loss(F.sum("loss"), n_scored).alias("score"),
    )


def coverage_gaps(expected_days: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the series-months whose non-null predictions have missing or unexpected days."""
    non_null_df = predictions.filter(F.col("prediction").isNotNull())
    day_masks = expected_days.select(
        *DAY_KEYS, _day_bit().alias("wanted"), F.lit(0).alias("given")
    ).unionByName(
        non_null_df.select(
            *DAY_KEYS, F.lit(0).alias("wanted"), _day_bit().alias("given")
        )
    )
    by_month = with_year_and_month(day_masks).groupBy(*SERIES_MONTH_KEYS)
    month_masks = by_month.agg(
        F.bit_or("wanted").alias("wanted"), F.bit_or("given").alias("given")
    )
    return month_masks.filter(F.col("wanted") != F.col("given")).select(
        *SERIES_MONTH_KEYS,
        _count_days(F.col("wanted")).alias("wanted_days"),
        _count_days(F.col("wanted").bitwiseAND(F.bitwise_not("given"))).alias(
            "missing_days"
        ),
        _count_days(F.col("given").bitwiseAND(F.bitwise_not("wanted"))).alias(
            "extra_days"
        ),
    )


def _day_bit() -> Column:
    """Encode the day of month as a bitmask, so a set of days is one integer that can be aggregated map-side."""
    return F.expr("shiftleft(1, dayofmonth(date) - 1)")


def _count_days(bitmask: Column) -> Column:
    return F.bit_count(bitmask).cast("long")
