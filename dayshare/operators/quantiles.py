"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
locates the target ranks by histogram refinement, in three steps:

1. Count values in coarse buckets, 64 per octave (power of two). Cumulative counts identify the
   buckets that contain a target rank.
2. Count the values in those buckets, about 1% of the total, in fine buckets.
3. Sort the distinct values in the fine buckets that contain a target rank.

Counts are partially aggregated before each shuffle, and only counts are sorted. The sort size per
task is bounded by the 64 bits of a double rather than by the group size: a coarse bucket has 2**22
fine buckets, and a fine bucket covers about 2**24 doubles. The input is scanned twice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayshare.functions.numeric import interpolate

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

COARSE_BUCKETS_PER_OCTAVE = 2**6
NARROW_BUCKETS_PER_OCTAVE = 2**11
FINE_BUCKETS_PER_OCTAVE = 2**28

# Exceeds the number of octaves between the smallest positive double and 1.
_EXPONENT_BIAS = 1100

_MOMENTS = ("count", "mean", "std", "max")

Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def plain_join(rows: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Join using the strategy Spark chooses. Suitable for any number of groups."""
    return rows.join(lookup, on)


def broadcast_join(rows: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Broadcast the lookup to join without a shuffle. Only for bounded-cardinality keys, such as bins or weekdays."""
    return rows.join(F.broadcast(lookup), on)


def exact_summary(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    before: str | None = None,
    join: Join = plain_join,
) -> DataFrame:
    """Compute ``count``, ``mean``, ``std``, ``max`` and the named quantiles of each group's non-null values.

    If ``before`` names a low-cardinality period column, such as the year, the result has one row per
    group and period, except the group's first. Each row summarises all of the group's earlier periods.

    ``join`` performs the inner join with a lookup that has a few rows per group and period.
    """
    group_keys = [*keys, "_until"] if before else list(keys)
    rows = rows.withColumn(
        "_coarse", _bucket(F.col(value_col), COARSE_BUCKETS_PER_OCTAVE)
    )

    coarse_counts_df = _count_coarse_buckets(rows, keys, value_col, before, group_keys)
    coarse_targets_df = _filter_quantile_buckets(
        coarse_counts_df, group_keys, "_coarse", fractions
    ).drop("_n")

    candidates_df = join(rows, coarse_targets_df, [*keys, "_coarse"])
    if before:
        candidates_df = candidates_df.filter(F.col(before) < F.col("_until"))
    value_counts_df = (
        candidates_df.groupBy(*group_keys, "_coarse", "_below", *_MOMENTS, value_col)
        .agg(F.count(value_col).alias("_n"))
        .withColumn("_fine", _bucket(F.col(value_col), FINE_BUCKETS_PER_OCTAVE))
    )
    fine_counts_df = value_counts_df.groupBy(*group_keys, "_coarse", "_fine").agg(
        F.sum("_n").alias("_n"),
        *[F.max(name).alias(name) for name in ("_below", *_MOMENTS)],
    )
    fine_targets_df = _filter_quantile_buckets(
        fine_counts_df, [*group_keys, "_coarse"], "_fine", fractions
    ).drop("_n")

    bucket_keys = [*group_keys, "_coarse", "_fine"]
    values_df = _filter_quantile_buckets(
        join(
            value_counts_df.select(*bucket_keys, value_col, "_n"),
            fine_targets_df,
            bucket_keys,
        ),
        bucket_keys,
        value_col,
        fractions,
    )
    summary_df = values_df.groupBy(*group_keys).agg(
        *[F.max(name).alias(name) for name in _MOMENTS],
        *[
            _quantile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        ],
    )
    return summary_df.withColumnRenamed("_until", before) if before else summary_df


def quantiles_from_counts(
    counts_df: DataFrame, key: str, value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return ``key``, ``fraction`` and the exact ``quantile``. Designed for hundreds of fractions and few groups.

    ``counts_df`` holds each group's values and their counts ``n``; a value may appear in multiple rows. Values
    are counted in narrow buckets, and only those in buckets containing a target rank are shuffled and ranked.
    """
    counts_df = counts_df.withColumn(
        "_bucket", _bucket(F.col(value_col), NARROW_BUCKETS_PER_OCTAVE)
    )
    buckets_df = counts_df.groupBy(key, "_bucket").agg(F.sum("n").alias("n"))
    group_window = Window.partitionBy(key)
    count_below = F.sum("n").over(group_window.orderBy("_bucket")) - F.col("n")
    buckets_df = buckets_df.withColumns(
        {"_below": count_below, "count": F.sum("n").over(group_window)}
    )

    def bin_rank(rank: Column) -> Column:
        return F.floor(rank / F.col("count") * len(fractions))

    # Bin the ranks so that an equi-join can match each target rank to the bucket that contains it.
    first_rank = F.col("_below")
    last_rank = F.col("_below") + F.col("n") - 1
    position = (F.col("count") - 1) * F.col("fraction")
    target_ranks_df = (
        buckets_df.select(key, "count")
        .distinct()
        .withColumn("fraction", F.explode(F.lit(np.array(fractions))))
    )
    target_ranks_df = target_ranks_df.withColumn(
        "_rank", F.explode(F.array(F.floor(position), F.ceil(position)))
    )
    target_ranks_df = target_ranks_df.withColumn("_section", bin_rank(F.col("_rank")))
    buckets_df = buckets_df.withColumn(
        "_section", F.explode(F.sequence(bin_rank(first_rank), bin_rank(last_rank)))
    )
    target_buckets_df = broadcast_join(
        buckets_df, target_ranks_df, [key, "count", "_section"]
    ).filter(F.col("_rank").between(first_rank, last_rank))

    bucket_keys = [key, "_bucket"]
    candidates_df = (
        counts_df.join(F.broadcast(target_buckets_df), bucket_keys, "left_semi")
        .groupBy(*bucket_keys, value_col)
        .agg(F.sum("n").alias("n"))
    )
    candidates_df = candidates_df.withColumn(
        "_within",
        F.sum("n").over(Window.partitionBy(*bucket_keys).orderBy(value_col))
        - F.col("n"),
    )
    matched_df = broadcast_join(
        candidates_df, target_buckets_df.drop("n"), bucket_keys
    ).withColumn("_below", F.col("_below") + F.col("_within"))
    matched_df = matched_df.filter(F.col("_rank").between(first_rank, last_rank))
    return matched_df.groupBy(key, "fraction").agg(
        interpolate(F.min(value_col), F.max(value_col), F.max(position)).alias(
            "quantile"
        )
    )


def _bucket(value: Column, buckets_per_octave: int) -> Column:
    """Return an order-preserving, log-scale bucket index. Nulls share the bucket of 0."""
    magnitude = (
        F.floor(F.log2(F.abs(value)) * buckets_per_octave)
        + _EXPONENT_BIAS * buckets_per_octave
    )
    return F.coalesce(F.signum(value).cast("long") * magnitude, F.lit(0))


def _count_coarse_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    before: str | None,
    group_keys: list[str],
) -> DataFrame:
    """Count each group's values per coarse bucket and attach the group's summary statistics to each count."""
    partials_df = rows.groupBy(*keys, *([before] if before else []), "_coarse").agg(
        F.count(value_col).alias("_n"),
        F.avg(value_col).alias("_mean"),
        F.var_pop(value_col).alias("_variance"),
        F.max(value_col).alias("_max"),
    )
    if before:
        partials_df = partials_df.withColumn(
            "_periods", F.collect_set(before).over(Window.partitionBy(*keys))
        )
        later_periods = F.filter("_periods", lambda period: period > F.col(before))
        partials_df = partials_df.withColumn("_until", F.explode(later_periods))

    group_window = Window.partitionBy(*group_keys)
    n = F.col("_n")
    partials_df = partials_df.withColumns(
        {
            "count": F.sum(n).over(group_window),
            "mean": F.try_divide(
                F.sum(n * F.col("_mean")).over(group_window),
                F.sum(n).over(group_window),
            ),
            "max": F.max("_max").over(group_window),
        }
    )
    squared_deviations = n * (
        F.col("_variance") + F.pow(F.col("_mean") - F.col("mean"), 2)
    )
    partials_df = partials_df.withColumn(
        "_squares", F.sum(squared_deviations).over(group_window)
    )
    return partials_df.groupBy(*group_keys, "_coarse").agg(
        F.sum(n).alias("_n"),
        F.lit(0).alias("_below"),
        *[F.max(name).alias(name) for name in ("count", "mean", "max")],
        F.sqrt(F.try_divide(F.max("_squares"), F.max("count") - 1)).alias("std"),
    )


def _filter_quantile_buckets(
    counts_df: DataFrame,
    partition_keys: list[str],
    order_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Keep the buckets that contain a target rank, updating ``_below`` to the count of smaller values."""
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = counts_df.withColumn(
        "_below", F.col("_below") + F.sum("_n").over(cumulative_window) - F.col("_n")
    )
    conditions = [
        contains_rank
        for fraction in fractions.values()
        for contains_rank in _contains_adjacent_ranks(fraction)
    ]
    return ranked_df.filter(reduce(operator.or_, conditions, F.col("count") == 0))


def _quantile_position_sql(fraction: float) -> str:
    return f"(count - 1) * {fraction}D"


def _contains_adjacent_ranks(fraction: float) -> list[Column]:
    """Return two predicates: whether a bucket contains the floor rank and the ceiling rank of a quantile's position."""
    return [
        F.expr(
            f"{round_fn}({_quantile_position_sql(fraction)}) - _below BETWEEN 0 AND _n - 1"
        )
        for round_fn in ("floor", "ceil")
    ]


def _quantile(value_col: str, fraction: float) -> Column:
    low, high = (
        F.max(F.when(contains_rank, F.col(value_col)))
        for contains_rank in _contains_adjacent_ranks(fraction)
    )
    return interpolate(low, high, F.max(F.expr(_quantile_position_sql(fraction))))
