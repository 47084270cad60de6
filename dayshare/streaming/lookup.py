"""Lookup tables for stream-static joins, laid out for partition pruning and data skipping."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayshare.keys import SERIES_KEYS
from dayshare.sources.store import StoredTable

SERIES_BUCKETS = 1024


class StoredLookup:
    """A lookup table partitioned by period, such as month, and clustered by series hash bucket.

    The table is written lazily on first use. ``version`` identifies the source data:
    a stream restarted with the same version reuses the stored table.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        period: Sequence[str],
        version: str | None = None,
    ):
        self._rows = df
        self._table = StoredTable(df.sparkSession, path)
        self._period = F.concat_ws("_", F.lit("of"), *period)
        self._version = version or uuid.uuid4().hex

    def touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows in the batch's periods and series buckets, which may include other series."""
        periods, buckets = batch_df.agg(
            F.collect_set(self._period), F.collect_set(_bucket())
        ).first()
        bucket_filter = f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        return (
            self._stored.filter(F.col("period").isin(periods))
            .filter(bucket_filter)
            .drop("period", "_bucket")
        )

    @cached_property
    def _stored(self) -> DataFrame:
        df = self._rows.withColumns({"_bucket": _bucket(), "period": self._period})
        if not self._table.has(self._version):
            clustered_df = df.repartitionByRange(
                "period", "_bucket"
            ).sortWithinPartitions("period", "_bucket")
            self._table.write(clustered_df, self._version, partition_by=["period"])
        return self._table.read([self._version], df.schema)


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*SERIES_KEYS), SERIES_BUCKETS)
