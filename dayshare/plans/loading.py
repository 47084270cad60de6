"""Ingestion jobs that load source files into tables without modifying their inputs."""

from pyspark.sql import DataFrame

from dayshare.operators import feed as deliveries
from dayshare.operators.narrowing import cast_columns, infer_narrowest_types
from dayshare.operators.panel import (
    deduplicate_days,
    require_keys,
    union_panels,
    with_log_targets,
)
from dayshare.operators.parameters import (
    ParameterFile,
    merged_parameters,
    rejected_entries,
)
from dayshare.sources import schemas
from dayshare.sources.store import StoredTable
from dayshare.sources.tables import create_small_dataframe


def load_panel(history: DataFrame, horizon: DataFrame, output_dir: str) -> DataFrame:
    """Union and deduplicate both panels, add log-scale targets, and write to ``OUTPUT_DIR/panel``.

    The job fails and leaves the existing table unchanged if a row has a null key or a day has
    conflicting rows.
    """
    panel = with_log_targets(
        deduplicate_days(require_keys(union_panels(history, horizon)))
    )
    return StoredTable(history.sparkSession, f"{output_dir}/panel").write(
        panel, compact=True
    )


def load_parameters(
    files: dict[ParameterFile, DataFrame], output_dir: str
) -> DataFrame:
    """Write the merged lookup to ``OUTPUT_DIR/parameters`` and invalid entries to ``OUTPUT_DIR/rejected_parameters``."""
    merged_df = merged_parameters(files)
    StoredTable(merged_df.sparkSession, f"{output_dir}/rejected_parameters").write(
        rejected_entries(files)
    )
    return StoredTable(merged_df.sparkSession, f"{output_dir}/parameters").write(
        merged_df
    )


def merge_feed(history: DataFrame, feed: DataFrame, output_dir: str) -> DataFrame:
    """Store the history with the feed merged in as ``OUT/phase_history``, and unusable rows as ``OUT/rejected_feed``.

    ``history`` may be the result of an earlier merge, even at the same place. That remembers
    each day's version, so the outcome does not depend on how the deliveries are split or ordered.
    """
    spark = history.sparkSession
    StoredTable(spark, f"{output_dir}/rejected_feed").write(
        deliveries.get_rejected_rows(feed)
    )
    columns = [
        *schemas.HISTORY.names,
        *{deliveries.STORED_VERSION_COLUMN} & set(history.columns),
    ]
    merged_df = deliveries.upsert(history.select(*columns), feed)
    return StoredTable(spark, f"{output_dir}/phase_history").write(
        merged_df, compact=True
    )


def store_narrowed(df: DataFrame, output_dir: str) -> DataFrame:
    """Downcast to the smallest numeric types, write to ``OUTPUT_DIR/narrowed``, and report each column's type."""
    report = infer_narrowest_types(df)
    type_records = [row.asDict() for row in report.collect()]
    downcast_df = cast_columns(
        df, {record["column_name"]: record["narrow_type"] for record in type_records}
    )
    StoredTable(df.sparkSession, f"{output_dir}/narrowed").write(downcast_df)
    return create_small_dataframe(df.sparkSession, type_records, report.schema)
