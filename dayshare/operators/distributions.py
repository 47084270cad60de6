"""Summary statistics for histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions.numeric import bin_position
from dayshare.keys import DAY_KEYS, SERIES_KEYS
from dayshare.operators.quantiles import QUARTILES, Join, exact_summary, plain_join
from dayshare.operators.ranking import sample_days
from dayshare.sources.tables import create_small_dataframe

# Distance from the quartiles to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    keys: Sequence[str] = (),
    tolerance: float = 1e-12,
) -> DataFrame:
    """Count non-null values in equal-width bins over each group's range, including empty bins.

    Bins are 0-based and left-inclusive; the last bin also includes its upper edge. A zero-width
    range is padded by 0.5 on each side.
    """
    non_null_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds = F.struct(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
    )
    if keys:
        with_bounds_df = non_null_df.join(
            non_null_df.groupBy(*keys).agg(bounds.alias("span")), list(keys)
        )
    else:
        with_bounds_df = non_null_df.withColumn(
            "span", non_null_df.agg(bounds).scalar()
        )

    low, high = F.col("low"), F.col("high")
    width = (high - low) / n_bins
    bin_index = F.least(
        F.floor(bin_position(F.col(value_col), low, width, tolerance)),
        F.lit(n_bins - 1),
    ).cast("int")
    counts = (
        with_bounds_df.select(*keys, value_col, "span.*")
        .groupBy(*keys, "low", "high", bin_index.alias("bin"))
        .count()
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    bin_col = F.col("bin")
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    ).select(
        *keys,
        "bin",
        (low + bin_col * width).alias("bin_low"),
        F.when(bin_col == n_bins - 1, high)
        .otherwise(low + (bin_col + 1) * width)
        .alias("bin_high"),
        F.coalesce(F.col("counts")[bin_col], F.lit(0)).alias("n_rows"),
    )


def equal_width_bin(
    df: DataFrame, value_col: str, n_bins: int, tolerance: float = 1e-9
) -> Column:
    """Return each value's 1-based equal-width bin. Bins are right-inclusive; the first also includes the minimum."""
    bounds = df.agg(
        F.struct(F.min(value_col).alias("low"), F.max(value_col).alias("high"))
    ).scalar()
    position = bin_position(
        F.col(value_col),
        bounds["low"],
        (bounds["high"] - bounds["low"]) / n_bins,
        tolerance,
    )
    return F.greatest(F.ceil(position), F.lit(1)).cast("int")


def box_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, join: Join = plain_join
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group without shuffling the input rows.

    See :func:`exact_summary` for ``join``. Whiskers extend to the most extreme values within the
    fences, but never end inside the box.
    """
    non_null_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    quartiles_df = exact_summary(
        non_null_df, keys, value_col, QUARTILES, join=join
    ).select(*keys, *QUARTILES)
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    inlier = F.when(
        F.col(value_col).between(
            F.col("q1") - fence_offset, F.col("q3") + fence_offset
        ),
        F.col(value_col),
    )
    return (
        join(non_null_df, quartiles_df, list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias(f"mean_{value_col}"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.least(F.min(inlier), F.max("q1")).alias("whisker_low"),
            F.greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
            (F.count("*") - F.count(inlier)).alias("n_outliers"),
        )
    )


def spike_histograms(
    df: DataFrame, threshold: float, sample_size: int, seed: int, n_bins: int
) -> DataFrame:
    """Sample days with phase above ``threshold`` and join each to the histogram of its series' non-negative phases.

    The ``sample_size`` sampled days are collected to the driver so their keys can be pushed down to the file scan.
    """
    phases = df.select(*DAY_KEYS, "phase")
    spikes = sample_days(phases.filter(F.col("phase") > threshold), sample_size, seed)
    spikes = spikes.select(*SERIES_KEYS, F.col("date").alias("spike_date"))
    spike_rows = [spike.asDict() for spike in spikes.collect()]
    for key in SERIES_KEYS:
        phases = phases.filter(F.col(key).isin([spike[key] for spike in spike_rows]))
    counts = histogram(
        phases.filter(F.col("phase") >= 0).distinct(), "phase", n_bins, SERIES_KEYS
    )
    return F.broadcast(
        create_small_dataframe(df.sparkSession, spike_rows, spikes.schema)
    ).join(counts, list(SERIES_KEYS))
