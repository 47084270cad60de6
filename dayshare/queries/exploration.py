"""Exploratory analysis of the panels: sizes, overlap, missing data, attributes and phase distributions.

Queries run on raw rows, including duplicates, unless they are described in terms of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.operators import distributions, profile, ranking, sketches
from dayshare.operators.quantiles import broadcast_join
from dayshare.queries.inputs import history, horizon

SUNDAY = 6
ATTRIBUTES = ("ther_area", "main_channel")
FOCUS_COUNTRIES = ("Brennovak", "Calvessim")
SEED = 42


def exploration_report(
    spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_COUNTRIES
) -> DataFrame:
    """Profile both panels: sizes, key overlap, missing hospital rates and out-of-range shares."""
    return profile.compare_panels(
        history(spark, data_dir), horizon(spark, data_dir), focus
    )


def unshared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the brands, countries and series that occur in only one of the two panels."""
    return profile.find_unmatched_keys(
        history(spark, data_dir), horizon(spark, data_dir)
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct brand, country and series counts in the history, per year and overall."""
    return sketches.approximate_key_counts(history(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the history."""
    return profile.null_counts(history(spark, data_dir))


def history_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series-months that fail the data quality checks required for features and scoring."""
    return profile.audit_months(history(spark, data_dir))


def series_attribute_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct therapeutic areas and main channels per series to check whether they are constant."""
    return profile.count_distinct_values_per_series(
        history(spark, data_dir), ATTRIBUTES
    )


def attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series per therapeutic area and per main channel, including nulls."""
    return profile.count_series_per_value(history(spark, data_dir), ATTRIBUTES)


def hospital_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean hospital rate across main channels."""
    return profile.average_hospital_rates(history(spark, data_dir))


def mixed_null_channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series with both null and non-null main channel values."""
    return profile.partly_null_series(history(spark, data_dir), "main_channel")


def series_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history length of each series."""
    return profile.history_lengths(history(spark, data_dir))


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of series history lengths."""
    return profile.count_frequencies(
        series_history_length(spark, data_dir), ["days", "years"], "n_series", "share"
    )


def history_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of series history lengths in years."""
    counts = distributions.histogram(
        series_history_length(spark, data_dir), "years", bins
    )
    return counts.withColumnRenamed("n_rows", "n_series")


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series by the month in which their history starts."""
    return profile.launch_cohorts(history(spark, data_dir))


def sunday_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` distinct Sunday rows of the history, ordered by brand, country and date."""
    sundays = history(spark, data_dir).filter(F.col("dayweek") == SUNDAY)
    return ranking.top_n_distinct_rows(sundays, ["brand", "country", "date"], n)


def series_first_rows(
    spark: SparkSession,
    data_dir: str,
    country: str = "Orsavel",
    brand: str = "WLGBLJ",
    n: int = 10,
) -> DataFrame:
    """Return the first ``n`` distinct rows of one series, ordered by date."""
    series = history(spark, data_dir).filter(
        (F.col("country") == country) & (F.col("brand") == brand)
    )
    return ranking.top_n_distinct_rows(series, ["date"], n)


def random_row_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample days from the history for inspection; deterministic for a given seed."""
    return ranking.sample_days(history(spark, data_dir), size, seed)


def sunday_phase_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each phase value on Sundays."""
    sundays = history(spark, data_dir).filter(
        (F.col("dayweek") == SUNDAY) & F.col("phase").isNotNull()
    )
    return profile.count_frequencies(sundays, ["phase"], "n_rows", "proportion")


def phase_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram of phase over the full history."""
    return distributions.histogram(history(spark, data_dir), "phase", bins)


def spike_series_histograms(
    spark: SparkSession,
    data_dir: str,
    above: float = 0.7,
    size: int = 5,
    seed: int = SEED,
    bins: int = 100,
) -> DataFrame:
    """Sample days whose phase exceeds ``above`` and compute a phase histogram for each day's full series."""
    return distributions.spike_histograms(
        history(spark, data_dir), above, size, seed, bins
    )


def phase_box_by_month_progress(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute phase box plot statistics for equal-width bins of month progress (``wd_perc``)."""
    history_df = history(spark, data_dir)
    binned_df = history_df.withColumn(
        "bin", distributions.equal_width_bin(history_df, "wd_perc", bins)
    )
    return distributions.box_statistics(binned_df, ["bin"], "phase", broadcast_join)


def phase_box_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase box plot statistics per working-day number and per weekday."""
    unpivoted_df = history(spark, data_dir).unpivot(
        "phase", ["wd", "dayweek"], "dimension", "day_number"
    )
    return distributions.box_statistics(
        unpivoted_df, ["dimension", "day_number"], "phase", broadcast_join
    )


def phase_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate phase quartiles per working-day number in a single pass."""
    return sketches.approximate_quartiles(history(spark, data_dir), ["wd"], "phase")
