"""Input readers for the queries, with column pruning so that unused columns are not read or shuffled."""

from pyspark.sql import DataFrame, SparkSession

from dayshare.keys import DAY_KEYS
from dayshare.operators.panel import deduplicate_days, union_panels
from dayshare.operators.pool import Pool
from dayshare.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled panel, including duplicates."""
    return read_table(spark, data_dir, "phase_history")


def horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw forecast horizon, including duplicates."""
    return read_table(spark, data_dir, "phase_horizon")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log-scale predictions, including duplicates."""
    return read_table(spark, data_dir, "raw_predictions")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted forecasts."""
    return read_table(spark, data_dir, "forecasts")


def read_history_days(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the history deduplicated by day, with the key, year, month and requested columns."""
    return deduplicate_days(_select_with_key(history(spark, data_dir), columns))


def panel(spark: SparkSession, data_dir: str, *columns: str) -> Pool:
    """Return the union of history and horizon as a ``Pool``, with the key, year, month and requested columns."""
    return Pool.of(
        _select_with_key(
            union_panels(history(spark, data_dir), horizon(spark, data_dir)), columns
        )
    )


def select_added_columns(enriched_df: DataFrame, pool: Pool) -> DataFrame:
    """Select the day key and the columns that are not already in ``pool.days``."""
    return enriched_df.select(
        *DAY_KEYS,
        *[name for name in enriched_df.columns if name not in pool.days.columns]
    )


def _select_with_key(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*dict.fromkeys([*DAY_KEYS, *columns]))
