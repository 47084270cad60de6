"""Data profiling for panels: keys, missing values, attributes and history lengths.

These functions take raw rows and aggregate them to series level or coarser before the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.functions.metric import sums_to_one
from dayshare.functions.numeric import array_sum
from dayshare.keys import SERIES_KEYS, SERIES_MONTH_KEYS
from dayshare.operators.panel import union_panels, with_year_and_month
from dayshare.operators.postprocess import with_overall_share
from dayshare.operators.ranking import with_position
from dayshare.operators.rollups import alias_columns

SOURCES = ("history", "horizon")
DAYS_PER_YEAR = 365

_PLURALS = {"brand": "brands", "country": "countries", "series": "series"}


def _flags_by_level(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Aggregate each flag with a logical OR per brand, country and series, identified by ``level``."""
    flag_aggregates = [
        F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in flags
    ]
    series_df = (
        df.select(*SERIES_KEYS, *alias_columns(flags))
        .groupBy(*SERIES_KEYS)
        .agg(*flag_aggregates)
    )
    level = (
        F.when(F.grouping("country") == 1, "brand")
        .when(F.grouping("brand") == 1, "country")
        .otherwise("series")
    )
    grouped = series_df.groupingSets(
        [["brand"], ["country"], list(SERIES_KEYS)], *SERIES_KEYS
    )
    return grouped.agg(level.alias("level"), *flag_aggregates)


def find_unmatched_keys(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return the brands, countries and series present in only one panel, identified by ``only_in``."""
    keys_df = _flags_by_level(
        union_panels(history, horizon),
        {source: F.col("source") == source for source in SOURCES},
    )
    only_in = F.when(F.col("history"), "history").otherwise("horizon")
    return keys_df.filter(F.col("history") != F.col("horizon")).select(
        "level", *SERIES_KEYS, only_in.alias("only_in")
    )


def compare_panels(
    history: DataFrame, horizon: DataFrame, focus_countries: Sequence[str]
) -> DataFrame:
    """Return one row per panel with row and key counts, unmatched keys, missing hospital rates and invalid shares."""
    conditions = {
        "present": F.lit(True),
        "focus": F.col("country").isin(*focus_countries),
        "no_rate": F.col("hospital_rate").isNull(),
    }
    flags = {
        f"{source}_{name}": (F.col("source") == source) & condition
        for source in SOURCES
        for name, condition in conditions.items()
    }
    keys_df = _flags_by_level(
        union_panels(history, horizon), flags | {"above_one": F.col("phase") > 1}
    )

    def count_keys(level: str, condition: Column) -> Column:
        return F.count_if((F.col("level") == level) & condition)

    def build_report(
        source: str, other_source: str, df: DataFrame, any_above_one: Column
    ) -> Column:
        is_present = F.col(f"{source}_present")
        has_null_rate = F.col(f"{source}_no_rate")
        is_unmatched = is_present & ~F.col(f"{other_source}_present")
        return F.struct(
            F.lit(source).alias("dataset"),
            df.agg(F.count("*")).scalar().alias("n_rows"),
            *[
                count_keys(level, is_present).alias(f"n_{plural}")
                for level, plural in _PLURALS.items()
            ],
            *[
                count_keys(level, is_unmatched).alias(f"own_{plural}")
                for level, plural in _PLURALS.items()
            ],
            count_keys("brand", F.col(f"{source}_focus")).alias("focus_brands"),
            count_keys("country", has_null_rate).alias("countries_missing_rate"),
            count_keys("brand", has_null_rate).alias("brands_missing_rate"),
            any_above_one.alias("any_phase_above_one"),
        )

    reports = F.array(
        build_report("history", "horizon", history, F.count_if("above_one") > 0),
        build_report("horizon", "history", horizon, F.lit(None).cast("boolean")),
    )
    return keys_df.agg(reports.alias("reports")).select(F.inline("reports"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in every column in one pass."""
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(df[name].isNull()).alias("n_null"),
        )
        for name in df.columns
    ]
    counts_df = df.agg(
        F.array(*count_structs).alias("columns"), F.count("*").alias("n_rows")
    )
    return counts_df.select(F.inline("columns"), "n_rows")


def count_distinct_values_per_series(
    df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count distinct non-null values per series as ``n_ATTRIBUTEs``. A count above 1 means the attribute changed."""
    distinct_df = df.select(*SERIES_KEYS, *attributes).distinct()
    return distinct_df.groupBy(*SERIES_KEYS).agg(
        *[F.count_distinct(name).alias(f"n_{name}s") for name in attributes]
    )


def count_series_per_value(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count distinct series per ``attribute`` and ``value``, including null values."""
    unpivoted_df = (
        df.select(*SERIES_KEYS, *attributes)
        .distinct()
        .unpivot(list(SERIES_KEYS), list(attributes), "attribute", "value")
    )
    return (
        unpivoted_df.distinct()
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("n_series"))
    )


def average_hospital_rates(df: DataFrame) -> DataFrame:
    """Average the hospital rate per non-null channel. Null rates are ignored, not treated as 0."""
    return (
        df.filter(F.col("main_channel").isNotNull())
        .groupBy("main_channel")
        .agg(
            F.count("hospital_rate").alias("n_rates"),
            F.avg("hospital_rate").alias("mean_hospital_rate"),
        )
    )


def partly_null_series(df: DataFrame, attribute: str) -> DataFrame:
    """Rank the series with both null and non-null values of an attribute by descending null count."""
    counts_df = df.groupBy(*SERIES_KEYS).agg(
        F.count_if(F.col(attribute).isNull()).alias("n_null"),
        F.count(attribute).alias("n_filled"),
    )
    partly_null_df = counts_df.filter((F.col("n_null") > 0) & (F.col("n_filled") > 0))
    return with_position(partly_null_df, [F.desc("n_null"), "n_filled", *SERIES_KEYS])


def history_lengths(df: DataFrame) -> DataFrame:
    """Return the first and last date of each series and the span between them in days and years."""
    spans_df = df.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    span_days = F.date_diff("last_date", "first_date")
    return spans_df.withColumns({"days": span_days, "years": span_days / DAYS_PER_YEAR})


def launch_cohorts(df: DataFrame) -> DataFrame:
    """Count the series by the calendar month of their first date."""
    cohorts = history_lengths(df).groupBy(
        F.year("first_date").alias("year"), F.month("first_date").alias("month")
    )
    return cohorts.agg(F.count("*").alias("n_series")).select(
        "year",
        "month",
        F.concat_ws("-", "year", "month").alias("year_month"),
        "n_series",
    )


def count_frequencies(
    df: DataFrame, columns: Sequence[str], count_col: str, share_col: str
) -> DataFrame:
    """Return the row count and share of all rows for each value of ``columns``."""
    return with_overall_share(
        df.groupBy(*columns).agg(F.count("*").alias(count_col)), count_col, share_col
    )


def audit_months(df: DataFrame) -> DataFrame:
    """Return the series-months with duplicate days, null or invalid shares, or missing or conflicting totals."""
    months_df = (
        with_year_and_month(df)
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.collect_set(F.struct("date", "wd", "phase", "monthly")).alias("days"),
        )
        .withColumn("phases", F.array_compact("days.phase"))
    )
    n_days = F.size("days")
    violations = {
        "repeated_rows": F.col("n_rows") - n_days,
        "repeated_wd": n_days - F.size(F.array_distinct("days.wd")),
        "null_phases": n_days - F.size("phases"),
        "negative_phases": F.size(F.filter("phases", lambda phase: phase < 0)),
        "phases_above_one": F.size(F.filter("phases", lambda phase: phase > 1)),
    }
    counts = violations | {
        "monthly_values": F.size(F.array_compact(F.array_distinct("days.monthly")))
    }
    audit_df = months_df.select(
        *SERIES_MONTH_KEYS,
        *[count.cast("long").alias(name) for name, count in counts.items()],
        sums_to_one(array_sum(F.col("phases"))).alias("sums_to_one"),
    )
    return audit_df.filter(
        (F.greatest(*violations) > 0)
        | (F.col("monthly_values") != 1)
        | ~F.col("sums_to_one")
    )
