"""Request and response messages between document blocks and shards, one row per non-empty (block, shard) pair.

Each entry in a message holds a few integers, a word, or both. Large messages are compressed individually.
At high shard counts they are too small to benefit, and are stored as uncompressed slices of one buffer.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dayshare.llm.arrays import binary_array, flatten, sizes_to_offsets, pack, unpack
from dayshare.llm.corpus import group_by_shard, join_lookup
from dayshare.sources.workspace import materialize

MESSAGES = "block long, shard int, compressed boolean, numbers binary, words binary"
BETWEEN_WORDS = b"\n"

# A shard that receives more messages than this is considered hot and is split across several tasks.
MESSAGES_PER_TASK = 1 << 20

_WORTH_COMPRESSING = 64


def questions(
    block: int,
    shard_ids: np.ndarray,
    numbers: Sequence[np.ndarray],
    words: pa.Array | None = None,
    smooth: int = 0,
) -> pa.Table:
    """Build one request per shard from a block's entries, which must be sorted by ``shard_ids``.

    The first ``smooth`` arrays in ``numbers`` change little between entries and are delta-encoded when compressed.
    """
    shards, sizes = np.unique(shard_ids, return_counts=True)
    key_columns = {
        "block": np.full(len(shards), block, np.int64),
        "shard": shards.astype(np.int32),
    }
    return pa.table(key_columns | _encode_payloads(sizes, numbers, words, smooth))


def build_responses(
    requests: pa.Table, sizes: np.ndarray, numbers: Sequence[np.ndarray]
) -> pa.Table:
    """Split the results into one response per request, given each request's entry count."""
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"]}
        | _encode_payloads(sizes, numbers, None, 0)
    )


def build_combined_message(
    requests: pa.Table,
    numbers: Sequence[np.ndarray],
    words: pa.Array | None = None,
    smooth: int = 0,
) -> pa.Table:
    """Pack entries into a single message that replaces the given requests to one shard."""
    shard_ids = np.full(len(numbers[0]), requests["shard"][0].as_py())
    return questions(requests["block"][0].as_py(), shard_ids, numbers, words, smooth)


def unpack_message_numbers(
    messages: pa.Table, count: int, smooth: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each message's entry count, and ``count`` integer arrays concatenated across all messages."""
    values = messages["numbers"].combine_chunks()
    is_compressed = messages["compressed"].to_numpy()
    raw_bytes, offsets = flatten(values.filter(~is_compressed))
    unpacked = list(map(unpack, values.filter(is_compressed).to_pylist()))
    sizes = np.empty(len(messages), np.int64)
    sizes[~is_compressed], sizes[is_compressed] = np.diff(offsets) // (8 * count), [
        len(columns[0]) for columns in unpacked
    ]

    numbers = np.empty((count, sizes.sum()), np.int64)
    numbers[:, np.repeat(~is_compressed, sizes)] = (
        raw_bytes.view("<i8").reshape(-1, count).T
    )
    for start, columns in zip(
        sizes_to_offsets(sizes)[:-1][is_compressed].tolist(), unpacked
    ):
        for row, column in zip(
            numbers, [*map(_zigzag_delta_decode, columns[:smooth]), *columns[smooth:]]
        ):
            row[start : start + len(column)] = column
    return sizes, numbers


def unpack_message_words(messages: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return each message's entry count, and the words concatenated across all messages."""
    values = messages["words"].combine_chunks()
    is_compressed = messages["compressed"].combine_chunks()
    decompressed = pa.array(
        map(zstandard.decompress, values.filter(is_compressed).to_pylist()), pa.binary()
    )
    words = pc.split_pattern(
        pc.replace_with_mask(values, is_compressed, decompressed), BETWEEN_WORDS
    )
    return words.value_lengths().to_numpy(), words.flatten()


@dataclass(frozen=True)
class Mail:
    """Routes requests to shards, salting hot shards to mitigate skew.

    Every block requests the most frequent words and trigrams, so the load on their shards grows with the
    corpus. ``busy`` lists these hot shards with their ``tasks`` counts; it is None if no shard can be hot.
    """

    asked: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(cls, requests: DataFrame, n_blocks: int) -> "Mail":
        """Detect hot shards, unless there are too few blocks for any (each sends at most one message per shard)."""
        if n_blocks <= MESSAGES_PER_TASK:
            return cls(requests, None)
        requests = materialize(requests, "questions")
        task_counts = requests.groupBy("shard").agg(
            F.ceil(F.count("*") / MESSAGES_PER_TASK).cast("int").alias("tasks")
        )
        return cls(
            requests, materialize(task_counts.filter("tasks > 1"), "busy-shards")
        )

    def gathered(self, combine: Callable[[pa.Table], pa.Table]) -> GroupedData:
        """Group requests by shard, using ``combine`` to pre-aggregate hot shards into one message per task."""
        if self.busy is None:
            return group_by_shard(self.asked)
        requests = self._with_tasks(self.asked, 1)
        combined = _group_by_task(requests.filter("tasks > 1")).applyInArrow(
            combine, MESSAGES
        )
        return group_by_shard(
            combined.unionByName(requests.filter("tasks = 1").drop("tasks"))
        )

    def answered(
        self, stored: DataFrame, handler: Callable, min_tasks: int = 1
    ) -> DataFrame:
        """Call ``handler`` with each shard's ``payload`` (or None) and requests, in at least ``min_tasks`` tasks."""

        def process_shard(shard_data: pa.Table, requests: pa.Table) -> pa.Table:
            if not len(requests):
                return requests.drop_columns("copy")
            return handler(
                next(iter(shard_data["payload"].to_pylist()), None), requests
            )

        salt = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("copy")
        stored = (
            self._with_tasks(stored, min_tasks)
            .select("shard", "payload", salt)
            .groupBy("shard", "copy")
        )
        return stored.cogroup(
            _group_by_task(self._with_tasks(self.asked, min_tasks))
        ).applyInArrow(process_shard, MESSAGES)

    def _with_tasks(self, df: DataFrame, min_tasks: int) -> DataFrame:
        if self.busy is None:
            return df.withColumn("tasks", F.lit(min_tasks))
        return join_lookup(df, self.busy, ["shard"]).withColumn(
            "tasks", F.greatest("tasks", F.lit(min_tasks))
        )


def _group_by_task(requests: DataFrame) -> GroupedData:
    salt = F.pmod(F.xxhash64("block"), F.col("tasks")).cast("int")
    return requests.withColumn("copy", salt).drop("tasks").groupBy("shard", "copy")


def _encode_payloads(
    sizes: np.ndarray,
    numbers: Sequence[np.ndarray],
    words: pa.Array | None,
    smooth: int,
) -> dict:
    offsets = sizes_to_offsets(sizes)
    nulls = pa.nulls(len(sizes), pa.binary())
    should_compress = offsets[-1] >= _WORTH_COMPRESSING * len(sizes)
    columns = {
        "compressed": np.full(len(sizes), should_compress),
        "numbers": nulls,
        "words": nulls,
    }
    if len(numbers) and should_compress:
        parts = np.split(np.asarray(numbers, "<i8"), offsets[1:-1], axis=1)
        columns["numbers"] = [
            pack(*map(_zigzag_delta_encode, part[:smooth]), *part[smooth:])
            for part in parts
        ]
    elif len(numbers):
        columns["numbers"] = binary_array(
            np.asarray(numbers, "<i8").T.ravel(), offsets * len(numbers)
        )
    if words is not None:
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), BETWEEN_WORDS)
        columns["words"] = (
            [zstandard.compress(part, 1) for part in joined.to_pylist()]
            if should_compress
            else joined
        )
    return columns


def _zigzag_delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode the values, storing each delta's sign in its lowest bit (zigzag encoding)."""
    deltas = np.diff(values, prepend=0)
    return deltas << 1 ^ deltas >> 63


def _zigzag_delta_decode(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps >> 1 ^ -(steps & 1))
