"""Streaming sink that updates stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dayshare.sources.store import StoredTable

# Write a full snapshot after this many batches to bound the number of parts a reader must merge.
BATCHES_PER_SNAPSHOT = 32

# Keys can never be evicted, so use RocksDB to let state grow beyond the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningTable:
    """An incrementally updated, merge-on-read table, where ``merge`` combines rows that share a key.

    ``merge`` must be associative, like sum or max: partially merged input must give the same
    result. Each batch writes only its own rows under its batch ID, so write cost is independent
    of table size and replays are idempotent. Periodically, a batch writes a full snapshot instead.

    Without ``merge``, rows are appended, and every ``batches_per_snapshot`` parts of equal span are
    compacted into one, so the active part count and write amplification grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._table = StoredTable(spark, path)
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot
        # Cache the parts active before and after this writer's last batch, so it lists the table only once.
        self._known_parts: list[str] | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch containing at most one row per key. A replay replaces the batch's previous output."""
        prefix = f"{batch_id:012d}"
        known_parts = (
            self._table.parts() if self._known_parts is None else self._known_parts
        )
        previous_parts = _get_active_parts(
            [part for part in known_parts if part < prefix]
        )
        min_id = self._first_covered(batch_id, len(previous_parts))
        if parts_to_compact := [
            part for part in previous_parts if _parse_batch_range(part)[0] >= min_id
        ]:
            df = self._table.read(parts_to_compact).unionByName(df)
            df = self._merge(df) if self._merge else df.hint("rebalance")
        part = (
            f"{prefix}-batch"
            if min_id == batch_id
            else f"{prefix}-from-{min_id}" if min_id else f"{prefix}-full"
        )
        self._table.write(df, part)
        self._known_parts = [*previous_parts, part]

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._table.parts())

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = _get_active_parts(self._table.parts())
        df = self._table.read(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _first_covered(self, batch_id: int, n_previous_parts: int) -> int:
        """Return the ID of the first batch to include in this batch's part."""
        if self._merge:
            return 0 if n_previous_parts >= self._batches_per_snapshot else batch_id
        span = 1
        while (batch_id + 1) % (span * max(self._batches_per_snapshot, 2)) == 0:
            span *= max(self._batches_per_snapshot, 2)
        return batch_id + 1 - span


def _parse_batch_range(part: str) -> tuple[int, int]:
    """Parse the first and last batch IDs from a part name."""
    max_id, *_, suffix = part.split("-")
    return int({"batch": max_id, "full": 0}.get(suffix, suffix)), int(max_id)


def _get_active_parts(parts: Iterable[str]) -> list[str]:
    """Return the parts that have not been compacted into a later part."""
    active_parts = []
    for part in sorted(parts, reverse=True):
        if (
            not active_parts
            or _parse_batch_range(part)[1] < _parse_batch_range(active_parts[-1])[0]
        ):
            active_parts.append(part)
    return active_parts[::-1]


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query with trigger interval ``every``, or an available-now trigger if none is given.

    Uses the RocksDB state store unless the session configures another. A query copies the
    session config at startup, so the temporary settings are reverted afterwards.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        return writer.option("checkpointLocation", checkpoint_dir).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
