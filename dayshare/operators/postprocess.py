"""Convert log-scale model output to shares that sum to 1 in each series-month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions.numeric import from_log_scale, safe_share, sorted_quantile
from dayshare.functions.windows import partition_window
from dayshare.keys import SEASON_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.rollups import zero_days


@dataclass(frozen=True)
class Corrections:
    """Prediction corrections, applied in field order after the inverse log transform and before normalisation."""

    subtract_offset: bool = False
    min_max_scale: bool = False
    absolute_minimum: bool = False
    zero_threshold: float | None = None


NO_CORRECTIONS = Corrections()
NO_NEGATIVES = Corrections(zero_threshold=0.0)
MIN_MAX = Corrections(min_max_scale=True)
ABSOLUTE_MINIMUM = Corrections(absolute_minimum=True)
OFFSET = Corrections(subtract_offset=True)
OFFSET_NO_NEGATIVES = Corrections(subtract_offset=True, zero_threshold=0.0)


def fit_zero_offsets(days: DataFrame) -> DataFrame:
    """Fit the per-season phase threshold below which a prediction is treated as zero sales.

    A regression never predicts exactly 0. If a fraction q of a season's days had no sales,
    subtracting the q-quantile of its phases brings a similar fraction of predictions to 0.
    Days with a null phase are included in the day count but excluded from the quantile.
    """
    seasons_df = days.groupBy(*SEASON_KEYS).agg(
        F.count("*").alias("n_rows"),
        (zero_days() / F.count("*")).alias("zero_share"),
        F.sort_array(F.collect_list("phase")).alias("phases"),
    )
    return seasons_df.withColumn(
        "zero_offset", sorted_quantile(F.col("phases"), F.col("zero_share"))
    ).drop("phases")


def with_zero_offset(days: DataFrame, past_days: DataFrame) -> DataFrame:
    """Add the ``zero_offset`` fitted on ``past_days``, defaulting to 0 for seasons with no non-null phase."""
    offsets_df = fit_zero_offsets(past_days).select(*SEASON_KEYS, "zero_offset")
    offset = F.coalesce("zero_offset", F.lit(0.0))
    return days.join(offsets_df, list(SEASON_KEYS), "left").select(
        *days.columns, offset.alias("zero_offset")
    )


def apply_corrections(
    df: DataFrame, corrections: Corrections, prediction_col: str = "prediction"
) -> Column:
    """Return the corrected prediction on the phase scale, before normalisation.

    Corrections that need the global minimum or maximum compute it from ``df``, which may contain duplicates.
    """
    value = from_log_scale(F.col(prediction_col))
    if corrections.subtract_offset:
        value = value - F.col("zero_offset")
    if corrections.min_max_scale:
        bounds = df.agg(
            F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
        ).scalar()
        value = F.try_divide(value - bounds["low"], bounds["high"] - bounds["low"])
    elif corrections.absolute_minimum:
        # After min-max scaling the minimum is 0, so this shift would be a no-op.
        value = value + df.agg(F.abs(F.min(value))).scalar()
    if corrections.zero_threshold is not None:
        value = F.when(value < corrections.zero_threshold, 0.0).otherwise(value)
    return value


def monthly_share(value: Column) -> Column:
    """Divide a value by its series-month total, returning 0 for a null value or a zero total."""
    return safe_share(value, F.sum(value).over(partition_window(*SERIES_MONTH_KEYS)))


def postprocess(
    days: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Convert the log-scale ``prediction_col`` to a monthly share and store it in ``prediction``.

    To subtract offsets, add them first with :func:`with_zero_offset`.
    """
    return normalise(
        days.withColumn(
            "prediction", apply_corrections(days, corrections, prediction_col)
        )
    )


def normalise(days: DataFrame, value_col: str = "prediction") -> DataFrame:
    """Set ``prediction`` to each row's share of the series-month total of ``value_col``."""
    return days.withColumn("prediction", monthly_share(F.col(value_col)))


def with_overall_share(df: DataFrame, value_col: str, share_col: str) -> DataFrame:
    """Add ``share_col``, each row's share of the grand total of ``value_col``, without shuffling the rows."""
    return df.withColumn(
        share_col, safe_share(F.col(value_col), df.agg(F.sum(value_col)).scalar())
    )
