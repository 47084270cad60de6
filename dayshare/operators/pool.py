"""Group size estimation and skew-aware lookup joins for cross-series statistics.

A single country, brand or weekday can account for a third of all rows, and brand cardinality
grows with the data. A lookup keyed by such columns is therefore broadcast only after its keys
have been counted. Larger lookups use a shuffle join with the skewed keys salted.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.operators.panel import deduplicate_days
from dayshare.operators.tasks import spread, compute_partition_count

MAX_BROADCAST_BYTES = 64 << 20

# Calendar keys have a fixed cardinality, so lookups keyed only by these and the year need no size check.
CALENDAR_KEY_CARDINALITIES = {"month": 12, "dayweek": 7, "wd": 32}

# A group is tracked if it is skewed or exceeds this share of all rows, which bounds the number tracked.
TRACKED_GROUP_SHARE = 1 / 1000

# Both are shares of a balanced partition: groups above SKEWED_GROUP_SHARE are salted into splits of SPLIT_SHARE.
SKEWED_GROUP_SHARE = 1 / 4
SPLIT_SHARE = 1 / 32

_BYTES_PER_CELL = 12


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics for a set of key columns, collected in one scan.

    Attributes:
        n_rows: The total row count across all groups.
        n_groups: The number of groups.
        n_group_years: The number of calendar years each group spans, summed over all groups.
        key_bytes: The mean size of a group key in bytes, excluding calendar columns.
        heaviest: The row counts of the largest groups, keyed by :func:`group_hash`.
        largest_unlisted: The row count of the largest group not in ``heaviest``.
    """

    n_rows: int
    n_groups: int
    n_group_years: int
    key_bytes: float
    heaviest: dict[int, int]
    largest_unlisted: int

    def heavier_than(self, threshold: float) -> dict[int, int]:
        """Return the tracked groups with more than ``threshold`` rows."""
        return {group: n for group, n in self.heaviest.items() if n > threshold}


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. The hash only selects an execution strategy, so collisions do not affect results."""
    return F.xxhash64(*keys)


class Pool:
    """The daily records used to compute cross-series statistics.

    ``rows`` holds the same data as ``days`` before deduplication. It is much cheaper to scan, so
    it is used for queries that duplicates cannot affect and for upper bounds on sizes.
    """

    def __init__(
        self,
        days: DataFrame,
        rows: DataFrame | None = None,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.days = days
        self.rows = days if rows is None else rows
        self.broadcast_bytes = broadcast_bytes
        self._sizes: dict[tuple[str, ...], GroupSizes] = {}

    @classmethod
    def of(cls, rows: DataFrame) -> "Pool":
        """Create a pool from raw rows, which may contain duplicates."""
        return cls(deduplicate_days(rows), rows)

    def sizes(self, keys: Sequence[str]) -> GroupSizes:
        """Return the group sizes for ``keys``, computing and caching them on first use."""
        self.measure([keys])
        return self._sizes[tuple(keys)]

    def measure(self, groupings: Iterable[Sequence[str]]) -> None:
        """Compute and cache group sizes for all uncached groupings in one scan."""
        if uncached := [
            keys
            for keys in dict.fromkeys(map(tuple, groupings))
            if keys not in self._sizes
        ]:
            self._sizes |= _measure_group_sizes(self.rows, uncached)

    def has_few_groups(self, keys: Sequence[str]) -> bool:
        """Check, without a scan, whether calendar cardinalities guarantee fewer groups than shuffle partitions."""
        return math.prod(
            CALENDAR_KEY_CARDINALITIES.get(key, math.inf) for key in keys
        ) < _partitions(self.rows)

    def rows_per_partition(self, keys: Sequence[str]) -> float:
        """Return the number of rows per partition in a perfectly balanced shuffle."""
        return self.sizes(keys).n_rows / _partitions(self.rows)

    def join(
        self,
        left: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join a lookup that has at most one row per group of ``keys`` in the pool.

        With ``extra_keys``, it may have two rows per group and year, distinguished by those columns.
        """
        join_keys = [*keys, *extra_keys]
        if (
            not _get_unbounded_keys(keys)
            or self._lookup_bytes(keys, len(lookup.columns), bool(extra_keys))
            <= self.broadcast_bytes
        ):
            joined_df = left.join(F.broadcast(lookup), join_keys, how)
        else:
            n_salts = self._pieces(_get_unbounded_keys(keys))
            salted_df = left.withColumn("_salt", F.pmod(F.hash(*left.columns), n_salts))
            replicated_df = lookup.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            n_partitions = compute_partition_count(
                self.rows, n_rows=self.sizes(_get_unbounded_keys(keys)).n_rows
            )
            joined_df = spread(salted_df, [*join_keys, "_salt"], n_partitions).join(
                replicated_df, [*join_keys, "_salt"], how
            )
        return joined_df.selectExpr(
            *[f"`{name}`" for name in dict.fromkeys([*left.columns, *lookup.columns])]
        )

    def _lookup_bytes(
        self, keys: Sequence[str], n_columns: int, two_rows_per_year: bool
    ) -> float:
        """Estimate a lookup's maximum size in bytes, reusing cached group sizes that cover its unbounded keys."""
        covering_groupings = (
            cached
            for cached in list(self._sizes)
            if set(_get_unbounded_keys(keys)) <= set(cached) <= set(keys)
        )
        measured_keys = next(covering_groupings, _get_unbounded_keys(keys))
        sizes = self.sizes(measured_keys)
        if two_rows_per_year:
            n_rows = 2 * sizes.n_group_years
        else:
            n_rows = sizes.n_group_years if "year" in keys else sizes.n_groups
        n_rows *= math.prod(
            CALENDAR_KEY_CARDINALITIES.get(key, 1)
            for key in keys
            if key not in measured_keys
        )
        return n_rows * (n_columns * _BYTES_PER_CELL + sizes.key_bytes)

    def _pieces(self, keys: Sequence[str]) -> Column:
        """Return the number of salts per group. Small splits limit skew when several hash to the same partition."""
        partition_size = self.rows_per_partition(keys)
        skewed_groups = self.sizes(keys).heavier_than(
            partition_size * SKEWED_GROUP_SHARE
        )
        if not skewed_groups:
            return F.lit(1)
        split_size = max(1.0, partition_size * SPLIT_SHARE)
        salt_counts = F.map_from_arrays(
            F.lit(list(skewed_groups)),
            F.lit([math.ceil(n / split_size) for n in skewed_groups.values()]),
        )
        return F.when(
            group_hash(keys).isin(list(skewed_groups)), salt_counts[group_hash(keys)]
        ).otherwise(1)


def _get_unbounded_keys(keys: Sequence[str]) -> list[str]:
    """Return the keys whose cardinality can grow with the data."""
    return [key for key in keys if key not in (*CALENDAR_KEY_CARDINALITIES, "year")]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _measure_group_sizes(
    df: DataFrame, groupings: list[tuple[str, ...]]
) -> dict[tuple[str, ...], GroupSizes]:
    def build_group_struct(keys: tuple[str, ...]) -> Column:
        return F.struct(
            group_hash(keys).alias("id"),
            F.octet_length(F.concat_ws("", *_get_unbounded_keys(keys))).alias("width"),
        )

    exploded_df = df.select(
        "date",
        F.posexplode(F.array(*map(build_group_struct, groupings))).alias(
            "grouping", "group"
        ),
    )
    year_span = F.year(F.max("date")) - F.year(F.min("date")) + 1
    groups_df = exploded_df.groupBy("grouping", "group.id", "group.width").agg(
        F.count("*").alias("n"), year_span.alias("years")
    )

    is_tracked = F.col("n") > df.agg(F.count("*")).scalar() * min(
        TRACKED_GROUP_SHARE, SKEWED_GROUP_SHARE / _partitions(df)
    )
    tracked_counts = F.map_from_entries(
        F.collect_list(F.when(is_tracked, F.struct("id", "n")))
    )
    aggregates = F.sum("n"), F.count("*"), F.sum("years"), F.avg("width")
    sizes_df = groups_df.groupBy("grouping").agg(
        *aggregates, tracked_counts, F.max(F.when(is_tracked, 0).otherwise(F.col("n")))
    )
    sizes_by_grouping = {
        groupings[index]: GroupSizes(*sizes) for index, *sizes in sizes_df.collect()
    }
    return dict.fromkeys(groupings, GroupSizes(0, 0, 0, 0, {}, 0)) | sizes_by_grouping
