"""Maximum-likelihood fits of the phase distribution for each season.

Precomputed parameters may leak test data, whereas fitting only on days before a cutoff
cannot. Both fits depend only on sums, so each takes a single aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions import gamma
from dayshare.functions.numeric import to_log_scale
from dayshare.keys import SEASON_KEYS

# Values are treated as constant when log(mean(x)) - mean(log(x)) is below this threshold.
MIN_LOG_GAP = 1e-6

# The initial estimate is accurate to 2 digits, and each iteration doubles that.
NEWTON_STEPS = 3


def fit_normal(days: DataFrame) -> DataFrame:
    """Fit the mean and population standard deviation of non-null phases, on the raw and log scales."""
    non_null_df = days.filter(F.col("phase").isNotNull())
    return (
        non_null_df.withColumn("log_phase", to_log_scale(F.col("phase")))
        .groupBy(*SEASON_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("phase").alias("alpha_norm_no_log"),
            F.stddev_pop("phase").alias("beta_norm_no_log"),
            F.avg("log_phase").alias("alpha_norm_log"),
            F.stddev_pop("log_phase").alias("beta_norm_log"),
        )
    )


def fit_gamma(days: DataFrame) -> DataFrame:
    """Fit the gamma ``shape`` and ``scale`` to the positive phases, with location fixed at 0."""
    positive_df = days.filter(F.col("phase") > 0)
    stats_df = positive_df.groupBy(*SEASON_KEYS).agg(
        F.count("*").alias("n"),
        F.avg("phase").alias("mean"),
        F.avg(F.ln("phase")).alias("mean_log"),
    )
    return with_gamma_fit(stats_df, F.col("mean"), F.col("mean_log")).drop(
        "mean", "mean_log"
    )


def with_gamma_fit(stats_df: DataFrame, mean: Column, mean_log: Column) -> DataFrame:
    """Add ``shape`` and ``scale``. Both are null for constant values, where the likelihood has no maximum."""
    log_gap = F.ln(mean) - mean_log
    fitted_df = stats_df.withColumn("_gap", F.when(log_gap >= MIN_LOG_GAP, log_gap))
    fitted_df = fitted_df.withColumn("shape", gamma.approximate_shape(F.col("_gap")))
    refined_shape = gamma.refine_shape(F.col("shape"), F.col("_gap"))
    for _ in range(NEWTON_STEPS):
        fitted_df = fitted_df.withColumn("shape", refined_shape)
    return fitted_df.withColumn("scale", mean / F.col("shape")).drop("_gap")
