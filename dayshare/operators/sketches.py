"""Single-pass approximate aggregations using mergeable sketches.

Each task emits one sketch per group, up to a few hundred kilobytes each. A single reducer cannot merge
the output of a million tasks, so aggregation runs in two stages, merging adjacent partitions first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayshare.functions.windows import prior_years_window
from dayshare.keys import SERIES_KEYS
from dayshare.operators.quantiles import QUARTILES

TASKS_PER_MERGE = 512

# At this size, a KLL sketch has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192

# With 2**14 registers, a HyperLogLog count has a standard error of 0.8%.
HLL_BITS = 14


def _neighbourhood() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("_neighbourhood")


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Build a KLL ``sketch`` of the non-null values per group, with exact ``n``, ``min`` and ``max``."""
    partial_sketches = df.groupBy(*keys, _neighbourhood()).agg(
        F.count(value).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.kll_sketch_agg_double(value, KLL_SIZE).alias("sketch"),
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )


def build_past_sketches(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``sketch`` and count ``n`` of prior years' phases per group and ``year``, omitting empty sketches."""
    window = prior_years_window(Window.partitionBy(*keys))
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE).over(window)
    yearly_sketches = build_quantile_sketches(days, [*keys, "year"], "phase")
    prior_sketches = yearly_sketches.select(
        *keys, "year", F.sum("n").over(window).alias("n"), merged_sketch.alias("sketch")
    )
    return prior_sketches.filter(F.col("n") > 0)


def estimate_quantile(probability: float | list[float]) -> Column:
    """Estimate a quantile, or an array of quantiles, from the ``sketch`` column."""
    return F.kll_sketch_get_quantile_double("sketch", F.lit(probability))


def approximate_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Estimate quartiles per group; count, min and max are exact."""
    return build_quantile_sketches(
        df.filter(F.col(value).isNotNull()), keys, value
    ).select(
        *keys,
        "n",
        F.col("min").alias(f"min_{value}"),
        *[
            estimate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.col("max").alias(f"max_{value}"),
    )


def approximate_past_medians(days: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Estimate the median phase over prior years for each value of each dimension."""
    group_columns = ["dimension", "group_value"]
    cast_df = days.select(
        "year", "phase", *[F.col(name).cast("string") for name in dimensions]
    )
    prior_sketches = build_past_sketches(
        cast_df.unpivot(["year", "phase"], list(dimensions), *group_columns),
        group_columns,
    )
    return prior_sketches.select(
        *group_columns, "year", "n", estimate_quantile(0.5).alias("approx_median")
    )


def approximate_key_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct brands, countries and series per year and overall (``period`` 'all'); ``n_rows`` is exact."""
    keys_by_metric = {
        "n_brands": ["brand"],
        "n_countries": ["country"],
        "n_series": SERIES_KEYS,
    }
    partial_sketches = df.groupBy(F.year("date").alias("year"), _neighbourhood()).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.xxhash64(*keys), HLL_BITS).alias(name)
            for name, keys in keys_by_metric.items()
        ],
    )
    count_exprs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in keys_by_metric
        ],
    ]
    yearly_counts = partial_sketches.groupBy(
        F.col("year").cast("string").alias("period")
    ).agg(*count_exprs)
    return yearly_counts.unionByName(
        partial_sketches.agg(F.lit("all").alias("period"), *count_exprs)
    )
