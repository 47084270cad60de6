"""Jobs that refresh leakage-free lookup tables: fitted parameters and yearly season statistics."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.keys import DAY_KEYS, SEASON_KEYS
from dayshare.operators.fits import fit_gamma, fit_normal
from dayshare.operators.panel import deduplicate_days
from dayshare.operators.parameters import GAMMA, NORM, NORM_LOG, as_parameter_file
from dayshare.operators.past_stats import BY_SEASON
from dayshare.operators.rollups import season_rollup
from dayshare.sources.csv_files import write_csv
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import cached, materialize

FIT_CUTOFF = date(2021, 1, 1)


def write_normal_fits(
    history: DataFrame, output_dir: str, cutoff: date = FIT_CUTOFF
) -> DataFrame:
    """Fit normal parameters, write them as ``norm_params.csv`` and ``norm_log_params.csv``, and return them."""
    fits = materialize(
        fit_normal(_select_daily_phases(history.filter(F.col("date") < cutoff))), "fits"
    )
    for file_spec in (NORM, NORM_LOG):
        write_csv(
            as_parameter_file(fits, file_spec, *map(F.col, file_spec.numbers)),
            f"{output_dir}/{file_spec.table}.csv",
            supersede=True,
        )
    return fits


def write_gamma_fits(
    history: DataFrame, output_dir: str, cutoff: date = FIT_CUTOFF
) -> DataFrame:
    """Fit gamma parameters, write the successful fits to ``gamma_params.csv``, and return all results."""
    fits = materialize(
        fit_gamma(_select_daily_phases(history.filter(F.col("date") < cutoff))), "fits"
    )
    parameters_df = as_parameter_file(
        fits, GAMMA, F.col("shape"), F.lit(0.0), F.col("scale")
    )
    write_csv(parameters_df, f"{output_dir}/{GAMMA.table}.csv", supersede=True)
    return fits


def refresh_season_stats(
    history: DataFrame, output_dir: str, force_years: Collection[int] = ()
) -> DataFrame:
    """Bring ``OUT/season_stats`` up to date, oldest year first, and return it. It then equals a rebuild.

    Closing a year stores what the next may know of each season, and notes in ``OUT/closings`` the
    digests of the years that went into it. A year is closed again if it or an earlier one has been
    completed or restated since, or if ``close_again`` names it. Other years' rows stay untouched.
    """
    spark = history.sparkSession
    stats_table = StoredTable(spark, f"{output_dir}/season_stats")
    refresh_log = StoredTable(spark, f"{output_dir}/closings")
    partition_versions = stats_table.parts()
    fingerprints_by_version = (
        dict(refresh_log.read().collect()) if refresh_log.parts() else {}
    )
    with cached(_select_daily_phases(history)) as days:
        checksums = sorted(
            map(
                tuple,
                days.groupBy("year")
                .agg(F.bit_xor(F.xxhash64(*DAY_KEYS, "phase")))
                .collect(),
            )
        )
        years = {year for year, _ in checksums}
        for year in sorted(
            years | {int(partition) - 1 for partition in partition_versions}
        ):
            # Write an empty partition for a year that is no longer in the history.
            partition, source_df = str(year + 1), (
                days if year in years else days.limit(0)
            )
            fingerprint = str(
                [entry for entry in checksums if entry[0] <= year]
                if year in years
                else []
            )
            if (
                year in force_years
                or fingerprints_by_version.get(partition_versions.get(partition))
                != fingerprint
            ):
                stats_table.write(_season_stats_as_of(source_df, year + 1), partition)
                log_entry = {
                    "version": stats_table.version(partition),
                    "inputs": fingerprint,
                }
                refresh_log.write(
                    create_small_dataframe(
                        spark, [log_entry], "version string, inputs string"
                    ),
                    partition,
                )
    return (
        stats_table.read()
        if years or partition_versions
        else _season_stats_as_of(days, 0)
    )


def _select_daily_phases(history: DataFrame) -> DataFrame:
    return deduplicate_days(history.select(*DAY_KEYS, "phase"))


def _season_stats_as_of(days: DataFrame, year: int) -> DataFrame:
    prior_stats = season_rollup(days.filter(F.col("year") < year))
    return prior_stats.select(
        *SEASON_KEYS, F.lit(year).alias("as_of_year"), *BY_SEASON.columns
    )
