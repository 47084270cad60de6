"""Column expressions for maximum likelihood estimation of the gamma distribution's shape."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of z^-n in the asymptotic series of ln(z) - digamma(z), keyed by power n.
_ASYMPTOTIC_COEFFICIENTS = {
    1: 1 / 2,
    2: 1 / 12,
    4: -1 / 120,
    6: 1 / 252,
    8: -1 / 240,
    10: 1 / 132,
    12: -691 / 32760,
}

# The series is accurate to double precision at or above this value; a recurrence shifts the argument into that range.
_RECURRENCE_SHIFT = 10


def log_minus_digamma(shape: Column) -> Column:
    """Return ln(shape) - digamma(shape), avoiding catastrophic cancellation."""
    series = sum(
        coeff * F.pow(shape + _RECURRENCE_SHIFT, -power)
        for power, coeff in _ASYMPTOTIC_COEFFICIENTS.items()
    )
    recurrence = sum(1 / (shape + step) for step in range(_RECURRENCE_SHIFT))
    return recurrence - F.log1p(_RECURRENCE_SHIFT / shape) + series


def _log_minus_digamma_derivative(shape: Column) -> Column:
    """Return the derivative of :func:`log_minus_digamma`."""
    series = sum(
        power * coeff * F.pow(shape + _RECURRENCE_SHIFT, -power - 1)
        for power, coeff in _ASYMPTOTIC_COEFFICIENTS.items()
    )
    recurrence = sum(F.pow(shape + step, -2) for step in range(_RECURRENCE_SHIFT))
    return (
        _RECURRENCE_SHIFT / (shape * (shape + _RECURRENCE_SHIFT)) - recurrence - series
    )


def approximate_shape(log_mean_ratio: Column) -> Column:
    """Solve ln(k) - digamma(k) = ``log_mean_ratio`` for k to within 1.5%."""
    return (
        3 - log_mean_ratio + F.sqrt(F.pow(log_mean_ratio - 3, 2) + 24 * log_mean_ratio)
    ) / (12 * log_mean_ratio)


def refine_shape(shape: Column, log_mean_ratio: Column) -> Column:
    """Take one Newton step in 1 / k, which doubles the number of correct digits.

    The initial estimate and update rule follow Minka, "Estimating a Gamma distribution" (2002).
    """
    return 1 / (
        1 / shape
        + (log_minus_digamma(shape) - log_mean_ratio)
        / (shape * shape * _log_minus_digamma_derivative(shape))
    )
