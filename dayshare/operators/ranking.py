"""Row numbering, top-N selection and sampling without sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayshare.keys import DAY_KEYS
from dayshare.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33

_SAMPLE_HASH_RANGE = 2**62

# Ratio of candidate days to the requested sample size.
_OVERSAMPLING = 100


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number in the given order that restarts for each value of ``within``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected in one task and broadcast: one row per shuffle partition and value of ``within``,
    which must be low-cardinality and non-null. The sorted rows are materialized first because
    recomputing the sort could produce different range boundaries.
    """
    numbered_df = materialize(
        df.orderBy(*within, *order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        ),
        "sorted",
    )
    numbered_df = numbered_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    sizes_df = numbered_df.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets_df = sizes_df.select(
        *within, "_range", (cumulative_count - F.col("_last")).alias("_shift")
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), [*within, "_range"])
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position")
    )


def top_n_distinct_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` distinct rows, with ``position`` as the first column."""
    top_df = df.distinct().orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def sample_days(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` distinct days uniformly, regardless of how often each is duplicated.

    The days with the lowest hash of the seed and day key are selected, so the sample does not
    depend on partitioning or row order. Only days that hash below a threshold are shuffled;
    the threshold is increased until there are enough candidates.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), *DAY_KEYS), F.lit(_SAMPLE_HASH_RANGE))
    fraction = _OVERSAMPLING * sample_size / max(df.count(), 1)
    while fraction < 1:
        candidates_df = df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        if candidates_df.select(*DAY_KEYS).distinct().count() >= sample_size:
            df = candidates_df
            break
        fraction *= _OVERSAMPLING
    return df.distinct().orderBy(sample_hash, *DAY_KEYS).limit(sample_size)
