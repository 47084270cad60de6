"""Validate and upsert the feed of late-arriving and restated daily records, which may be out of order or invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions.text import is_blank, parse_iso_day
from dayshare.keys import DAY_KEYS, SERIES_KEYS
from dayshare.operators.tasks import repartition_if_balanced, compute_partition_count

# The most recently received version of a day takes precedence, with ties broken by the highest id.
VERSION_ORDER = ("received_at", "feed_id")

# Column of the merged history that stores the VERSION_ORDER fields; null for days that never came from the feed.
STORED_VERSION_COLUMN = "version"


def _rejection_reason() -> Column:
    return (
        F.when(is_blank(F.col("country")), "no country")
        .when(is_blank(F.col("brand")), "no brand")
        .when(
            parse_iso_day(F.col("date")).isNull(),
            "date is not a day written yyyy-MM-dd",
        )
    )


def get_valid_rows(feed: DataFrame) -> DataFrame:
    """Return rows with a valid series key and date, parsing ``date`` to a date type. Supports streaming."""
    return feed.filter(_rejection_reason().isNull()).withColumn(
        "date", parse_iso_day(F.col("date"))
    )


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with a rejection ``reason`` added. Supports streaming."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def version(*columns: str) -> Column:
    """Wrap columns in a struct that sorts by version, so the maximum per day is the latest record."""
    return F.struct(*VERSION_ORDER, *columns)


def upsert(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest feed records into the history, returning one row per day.

    An update replaces the entire row, including nulls. ``action`` is 'kept', 'updated' or
    'inserted', and ``feed_id`` identifies the applied version. Both inputs are unioned and aggregated
    once, so a hot key with many duplicates or versions is reduced map-side before the only shuffle.
    Large inputs without hot keys are first repartitioned by series to bound the sort in each task.

    A stored row with a newer version is never overwritten, so feed batches can be merged in any order.
    """
    if STORED_VERSION_COLUMN not in history.columns:
        history = history.withColumn(
            STORED_VERSION_COLUMN,
            F.lit(None).cast(feed.select(*VERSION_ORDER).schema.toNullable()),
        )
    value_columns = [name for name in history.columns if name not in DAY_KEYS]
    existing_df = history.select(*DAY_KEYS, F.struct(*value_columns).alias("stored"))
    updates_df = get_valid_rows(feed).withColumn(STORED_VERSION_COLUMN, version())
    combined_df = existing_df.unionByName(
        updates_df.select(*DAY_KEYS, version(*value_columns).alias("delivered")),
        allowMissingColumns=True,
    )
    combined_df = repartition_if_balanced(
        combined_df,
        SERIES_KEYS,
        compute_partition_count(combined_df, n_rows=history.count() + feed.count()),
    )
    days = combined_df.groupBy(*DAY_KEYS).agg(
        F.first("stored", ignorenulls=True).alias("stored"),
        F.max("delivered").alias("delivered"),
    )
    is_stale = (
        F.col("delivered")[STORED_VERSION_COLUMN]
        < F.col("stored")[STORED_VERSION_COLUMN]
    )
    keep_existing = F.coalesce(is_stale, F.col("delivered").isNull())
    return days.select(
        *DAY_KEYS,
        *[
            F.when(keep_existing, F.col("stored")[name])
            .otherwise(F.col("delivered")[name])
            .alias(name)
            for name in value_columns
        ],
        F.when(keep_existing, "kept")
        .when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
        F.when(~keep_existing, F.col("delivered.feed_id")).alias("feed_id"),
    )
