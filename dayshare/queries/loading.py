"""Ingestion jobs for the panel, the delivery feed, and the supplied and fitted parameter files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayshare.operators.feed import STORED_VERSION_COLUMN
from dayshare.operators.panel import (
    deduplicate_days,
    filter_to_matching_series,
    union_panels,
)
from dayshare.operators.parameters import PARAMETER_FILES
from dayshare.plans import loading, refitting
from dayshare.queries import inputs
from dayshare.sources.tables import read_table
from dayshare.sources.workspace import new_folder


def panel_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load history and horizon into one validated panel table with log-scale targets."""
    history = inputs.history(spark, data_dir)
    horizon = inputs.horizon(spark, data_dir)
    return loading.load_panel(history, horizon, out or new_folder(spark, "load"))


def horizon_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate history and horizon, keeping only the series in the forecast horizon."""
    horizon = inputs.horizon(spark, data_dir)
    return filter_to_matching_series(
        deduplicate_days(union_panels(inputs.history(spark, data_dir), horizon)),
        horizon,
    ).drop("year")


def history_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert late-arriving and restated feed records into a stored copy of the history."""
    history = read_table(
        spark, data_dir, "phase_history", optional=[STORED_VERSION_COLUMN]
    )
    feed = read_table(spark, data_dir, "phase_feed")
    return loading.merge_feed(history, feed, out or new_folder(spark, "upsert")).drop(
        STORED_VERSION_COLUMN
    )


def numeric_narrowing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the history with numeric columns downcast to the smallest types that fit, and report those types."""
    return loading.store_narrowed(
        inputs.history(spark, data_dir), out or new_folder(spark, "narrowing")
    )


def fit_parameter_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the four parameter files (Parquet or CSV) and write them as one typed lookup table."""
    param_dfs = {
        spec: read_table(spark, data_dir, spec.table) for spec in PARAMETER_FILES
    }
    return loading.load_parameters(param_dfs, out or new_folder(spark, "parameters"))


def normal_fit_by_series_month(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = refitting.FIT_CUTOFF,
) -> DataFrame:
    """Fit and write raw and log-scale normal parameters per series and calendar month, using pre-cutoff data."""
    return refitting.write_normal_fits(
        inputs.history(spark, data_dir), out or new_folder(spark, "normal"), cutoff
    )


def gamma_fit_by_series_month(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = refitting.FIT_CUTOFF,
) -> DataFrame:
    """Fit and write maximum-likelihood gamma parameters per series and calendar month, using pre-cutoff data."""
    return refitting.write_gamma_fits(
        inputs.history(spark, data_dir), out or new_folder(spark, "gamma"), cutoff
    )
