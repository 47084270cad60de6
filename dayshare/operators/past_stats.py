"""Leakage-free phase statistics, computed per group from the years before each row's year.

Each grouping adds ``PREFIX_mean``, ``_std``, ``_max``, ``_median`` and ``_count``. All five are
null if the group has no prior year or the grouping key is null. If the prior years contain only
null phases, the count is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayshare.functions.numeric import array_sum, sorted_quantile
from dayshare.functions.windows import prior_years_window, partition_window
from dayshare.keys import SEASON_KEYS, SERIES_KEYS
from dayshare.operators.pool import Pool, group_hash
from dayshare.operators.quantiles import exact_summary
from dayshare.operators.rollups import PAST_STATISTICS, phase_statistics

# Groups above MAX_ROWS_PER_TASK are never collected in one task; those within _SMALL_GROUP_THRESHOLD always can be.
MAX_ROWS_PER_TASK = 200_000
_SMALL_GROUP_THRESHOLD = 25_000


@dataclass(frozen=True)
class Grouping:
    """Grouping keys and output column prefix for a set of prior-year statistics."""

    prefix: str
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The output column names of the five statistics."""
        return [f"{self.prefix}_{name}" for name in PAST_STATISTICS]


BY_SEASON = Grouping("phase_bcm", SEASON_KEYS)
BY_BRAND = Grouping("phase_brand", ("brand",))
BY_BRAND_MONTH = Grouping("phase_brand_month", ("brand", "month"))
BY_COUNTRY = Grouping("phase_country", ("country",))
BY_COUNTRY_MONTH = Grouping("phase_country_month", ("country", "month"))
BY_WEEKDAY = Grouping("phase_dayweek", ("dayweek",))
BY_WORKING_DAY = Grouping("phase_wd", ("wd",))
BY_WORKING_DAY_MONTH = Grouping("phase_wd_month", ("wd", "month"))


def with_past_stats(
    days: DataFrame,
    grouping: Grouping,
    pool: Pool | None = None,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add a grouping's prior-year statistics to each day. Groups within a series are bounded, so they use a window."""
    if set(SERIES_KEYS) <= set(grouping.keys):
        prior_window = prior_years_window(partition_window(*grouping.keys))
        aggregates = phase_statistics(PAST_STATISTICS, grouping.prefix)
        statistics = {
            name: column.over(prior_window) for name, column in aggregates.items()
        }
        # Use sum rather than count so that the result is null when there are no prior rows.
        count = F.sum(F.col("phase").isNotNull().cast("long")).over(prior_window)
        return days.withColumns(statistics | {f"{grouping.prefix}_count": count})
    pool = pool or Pool(days)
    return pool.join(
        days,
        past_stats_table(pool, grouping, max_rows_per_task),
        [*grouping.keys, "year"],
    )


def past_stats_table(
    pool: Pool, grouping: Grouping, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute exact prior-year statistics per group and ``year``.

    Group sizes determine the strategy. A small group has its phases sorted in a single task, which
    is fastest. A group that is large, in absolute terms or relative to the others, is never collected
    and uses :func:`exact_summary` instead. All groups use it if the large groups are too many to
    track or contain most of the rows, or if there are too few groups for full parallelism.
    """
    keys = grouping.keys
    if pool.has_few_groups(keys):
        return _past_stats_by_counting(pool.days, keys, pool).toDF(
            *keys, "year", *grouping.columns
        )
    row_limit = min(
        max_rows_per_task, max(_SMALL_GROUP_THRESHOLD, pool.rows_per_partition(keys))
    )
    sizes = pool.sizes(keys)
    large_groups = sizes.heavier_than(row_limit)
    if (
        sizes.largest_unlisted > row_limit
        or 2 * sum(large_groups.values()) > sizes.n_rows
    ):
        stats_df = _past_stats_by_counting(pool.days, keys, pool)
    elif not large_groups:
        stats_df = _past_stats_by_sorting(pool.days, keys)
    else:
        is_large = group_hash(keys).isin(list(large_groups))
        stats_df = _past_stats_by_sorting(pool.days.filter(~is_large), keys).union(
            _past_stats_by_counting(pool.days.filter(is_large), keys, pool)
        )
    return stats_df.toDF(*keys, "year", *grouping.columns)


def _past_stats_by_counting(
    days: DataFrame, keys: Sequence[str], pool: Pool
) -> DataFrame:
    def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
        return pool.join(
            df, lookup, keys, "inner", [name for name in on if name not in keys]
        )

    summary_df = exact_summary(
        days, keys, "phase", {"median": 0.5}, before="year", join=join_lookup
    )
    return summary_df.select(*keys, "year", *PAST_STATISTICS)


def _past_stats_by_sorting(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    year_stats = F.struct(
        F.collect_list("phase").alias("phases"),
        F.count("phase").alias("n"),
        F.coalesce(F.avg("phase"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("phase"), F.lit(0.0)).alias("variance"),
    )
    yearly_df = days.groupBy(*keys, "year").agg(year_stats.alias("one_year"))
    prior_window = prior_years_window(Window.partitionBy(*keys))
    prior_df = yearly_df.select(
        *keys, "year", F.collect_list("one_year").over(prior_window).alias("past")
    )
    prior_df = prior_df.filter(F.size("past") > 0).withColumn(
        "phases", F.sort_array(F.flatten("past.phases"))
    )

    count = F.size("phases").cast("long")
    total = array_sum(F.transform("past", lambda year: year["n"] * year["mean"]))
    squared_deviations = F.transform(
        "past",
        lambda year: year["n"]
        * (year["variance"] + F.pow(year["mean"] - F.col("mean"), 2)),
    )
    return prior_df.withColumn("mean", F.try_divide(total, count)).select(
        *keys,
        "year",
        "mean",
        F.when(count > 1, F.sqrt(array_sum(squared_deviations) / (count - 1))).alias(
            "std"
        ),
        F.array_max("phases").alias("max"),
        sorted_quantile(F.col("phases"), 0.5).alias("median"),
        count.alias("count"),
    )


def past_mean_table(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute only ``past_mean`` per group and ``year``, in a single pass."""
    yearly_df = days.groupBy(*keys, "year").agg(
        F.sum("phase").alias("total"), F.count("phase").alias("n")
    )
    prior_window = prior_years_window(Window.partitionBy(*keys))
    mean = F.try_divide(
        F.sum("total").over(prior_window), F.sum("n").over(prior_window)
    )
    return yearly_df.select(*keys, "year", mean.alias("past_mean"))
