"""Size the partitions of a large panel by row count.

Spark sizes partitions by compressed bytes, and daily rows compress very well. By default, a single task
can receive many millions of rows, exceeding the memory available for sorts, windows and joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_TASK = 600_000

# Inputs needing at most this many partitions keep Spark's default partitioning, which is faster for small tables.
FEW_TASKS = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    df: DataFrame, rows_per_partition: int | None = None, n_rows: int | None = None
) -> int | None:
    """Return the target partition count, or None for small inputs. Triggers a count unless ``n_rows`` is given.

    The result is at least ``spark.sql.shuffle.partitions``; otherwise a join would trigger another shuffle.
    """
    n_partitions = math.ceil(
        (df.count() if n_rows is None else n_rows)
        / (rows_per_partition or DAYS_PER_TASK)
    )
    return (
        max(n_partitions, get_shuffle_partitions(df))
        if n_partitions > FEW_TASKS
        else None
    )


def spread(df: DataFrame, keys: Sequence[str], n_partitions: int | None) -> DataFrame:
    """Repartition by key using the count from :func:`compute_partition_count`, if any. AQE will not coalesce the result."""
    return df.repartition(n_partitions, *keys) if n_partitions else df


def partition_id_for_keys(keys: Sequence[str], n_partitions: int) -> Column:
    """Return the partition ID that :func:`spread` assigns to a row."""
    return F.pmod(F.hash(*keys), n_partitions)


def find_skewed_partitions(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> list[int]:
    """Return the IDs of partitions that would exceed twice the target row count after :func:`spread`."""
    partition_sizes = df.groupBy(
        partition_id_for_keys(keys, n_partitions).alias("task")
    ).count()
    return sorted(
        row.task
        for row in partition_sizes.filter(F.col("count") > 2 * DAYS_PER_TASK).collect()
    )


def repartition_if_balanced(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Repartition raw rows before deduplication, unless that would create skewed partitions.

    With few duplicates, map-side aggregation saves nothing and forces each scan task to buffer or
    spill all its rows. With a hot key it is worth that cost, so the input is returned unchanged.
    """
    return (
        df
        if not n_partitions or find_skewed_partitions(df, keys, n_partitions)
        else spread(df, keys, n_partitions)
    )
