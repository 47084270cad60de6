"""Evaluation metric: root mean squared error (RMSE) weighted by quarter and monthly volume."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error weights for quarters 1 to 4.
QUARTER_WEIGHTS = (1.0, 0.75, 0.66, 0.5)

# Tolerance for a month's shares summing to 1: relative 1e-4 plus absolute 1e-8.
SUM_TOLERANCE = 0.00010001

# Scores are reported to 8 decimals; their mean and spread across folds are reported in thousandths.
SCORE_DECIMALS = 8
ERROR_SCALE = 1000


def error_weight() -> Column:
    """Return the weight of a squared error, computed from the ``date`` and ``monthly`` columns."""
    return F.col("monthly") * F.element_at(
        F.lit(list(QUARTER_WEIGHTS)), F.quarter("date")
    )


def loss(prediction: Column) -> Column:
    """Return a day's weighted squared error, or null if the prediction, phase or monthly total is null."""
    residual = F.col("phase") - prediction
    return residual * residual * error_weight()


def root_mean_loss(total_loss: Column, n_scored: Column) -> Column:
    """Return the unrounded weighted RMSE from a summed loss, or null if no rows were scored."""
    return F.sqrt(F.try_divide(total_loss, n_scored))


def score(prediction: Column) -> Column:
    """Aggregate daily losses into the weighted RMSE, rounded for reporting."""
    return F.round(F.sqrt(F.avg(loss(prediction))), SCORE_DECIMALS)


def sums_to_one(total: Column) -> Column:
    """Check whether a month's shares sum to 1 within tolerance. A null sum returns false."""
    return F.coalesce(F.abs(total - 1) <= SUM_TOLERANCE, F.lit(False))
