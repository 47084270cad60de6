"""Build the daily panel (*days*) from raw rows: one row per series and date, the input to all features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions.numeric import to_log_scale
from dayshare.keys import DAY_KEYS, SEASON_KEYS, SERIES_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.tasks import (
    find_skewed_partitions,
    spread,
    compute_partition_count,
    partition_id_for_keys,
)


def union_panels(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Union the labelled history with the forecast horizon, tagging each row with its ``source``."""
    return history.withColumn("source", F.lit("history")).unionByName(
        horizon.withColumn("source", F.lit("horizon")), allowMissingColumns=True
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Derive ``year`` and ``month`` from the date."""
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def deduplicate_days(df: DataFrame) -> DataFrame:
    """Deduplicate by series and date and derive ``year`` and ``month``. Fail on conflicting duplicates.

    Rows are collected into one set per season, whose size is bounded by the calendar. The output stays
    partitioned by season, so lags, roll-ups, monthly shares and joins on season need no further
    shuffle. All columns are shuffled, so select only the required ones first.

    The aggregation sorts each task's entire input, and one file split can contain millions of days.
    Rows are therefore counted, and large panels are first repartitioned to bound the days per task.
    Only rows destined for skewed partitions are also deduplicated map-side, so the duplicates of a
    hot key are not all sent to one task. If the input has only key columns and the monthly total,
    it is packed into one row per series-month, so individual days are never shuffled.

    Rows with a null country, brand or date are dropped; use :func:`require_keys` to fail on
    them instead.
    """
    output_columns = list(dict.fromkeys([*df.columns, "year", "month"]))
    # Downstream joins infer the same filter. Applying it here lets them all reuse one shuffle.
    valid_df = df.withColumn("month", F.month("date")).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in SEASON_KEYS)
    )
    valid_df = valid_df.drop("year")
    group_keys = SEASON_KEYS
    if n_partitions := compute_partition_count(df):
        if set(valid_df.columns) <= {*DAY_KEYS, "month", "monthly"}:
            return _deduplicate_by_month(valid_df, n_partitions).select(*output_columns)
        # With many seasons, sorting by a hash is faster than sorting by the string keys.
        group_keys = (F.xxhash64(*SEASON_KEYS), *SEASON_KEYS)
        if skewed_partitions := find_skewed_partitions(
            valid_df, SEASON_KEYS, n_partitions
        ):
            is_skewed = partition_id_for_keys(SEASON_KEYS, n_partitions).isin(
                skewed_partitions
            )
            valid_df = valid_df.filter(~is_skewed).unionByName(
                _deduplicate_by_season(valid_df.filter(is_skewed), group_keys)
            )
        valid_df = spread(valid_df, SEASON_KEYS, n_partitions)
    return (
        _deduplicate_by_season(valid_df, group_keys)
        .withColumn("year", F.year("date"))
        .select(*output_columns)
    )


def _deduplicate_by_season(
    df: DataFrame, season_keys: Sequence[Column | str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in SEASON_KEYS]
    seasons = df.groupBy(*season_keys).agg(
        F.collect_set(F.struct(*value_columns)).alias("days")
    )
    is_consistent = F.size(F.array_distinct("days.date")) == F.size("days")
    return seasons.select(*SEASON_KEYS, _inline_or_raise(is_consistent, "days"))


def _deduplicate_by_month(df: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate and partition by season. A month's rows that differ only by date are shuffled as one bitmask row."""
    value_columns = [name for name in df.columns if name not in (*SEASON_KEYS, "date")]
    grouped = df.withColumn("year", F.year("date")).groupBy(
        *SERIES_MONTH_KEYS, *value_columns
    )
    packed_df = spread(
        grouped.agg(F.expr("bit_or(shiftleft(1, day(date) - 1)) AS bits")),
        SEASON_KEYS,
        n_partitions,
    )
    # The sum equals the bitwise OR unless a day's bit is set in more than one row.
    is_consistent = (F.sum("bits") == F.bit_or("bits")).alias("consistent")
    months = packed_df.groupBy(*SERIES_MONTH_KEYS).agg(
        F.collect_set(F.struct("bits", *value_columns)).alias("days"), is_consistent
    )
    month_start = F.make_date("year", "month", F.lit(1)).alias("first")
    months = months.select(
        *SERIES_MONTH_KEYS, month_start, _inline_or_raise(F.col("consistent"), "days")
    )
    days = months.withColumn("offset", F.explode(F.lit(list(range(31))))).filter(
        F.getbit("bits", "offset") == 1
    )
    return days.select(
        *SERIES_MONTH_KEYS, F.date_add("first", "offset").alias("date"), *value_columns
    )


def _inline_or_raise(is_consistent: Column, array_col: str) -> Column:
    error_message = F.format_string(
        "differing rows share country, brand and date: %s, %s, month %d", *SEASON_KEYS
    )
    return F.inline(
        F.when(is_consistent, F.col(array_col)).otherwise(F.raise_error(error_message))
    )


def require_keys(df: DataFrame) -> DataFrame:
    """Fail the job if any row has a null country, brand or date."""
    return df.withColumns(
        {key: F.coalesce(key, F.raise_error(f"a row has no {key}")) for key in DAY_KEYS}
    )


def with_log_targets(days: DataFrame) -> DataFrame:
    """Add ``log_phase`` and ``log_monthly``, since the model is trained on the log scale."""
    return days.withColumns(
        {f"log_{name}": to_log_scale(F.col(name)) for name in ("phase", "monthly")}
    )


def filter_to_matching_series(days: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose (country, brand) pair appears in ``reference_df``.

    Each series is exploded into its twelve seasons so that the semi join does not reshuffle ``days``.
    """
    seasons = (
        reference_df.select(*SERIES_KEYS)
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    return days.join(seasons, list(SEASON_KEYS), "left_semi").select(*days.columns)
