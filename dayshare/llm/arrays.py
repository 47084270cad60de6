"""NumPy and Arrow steps that tasks share."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Tasks work on about this much text at a time, which bounds their memory.
BLOCK_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into even parts, with at most about ``size`` bytes in a column."""
    for batch in batches:
        before = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        parts = before[-1] // size + 1
        for start, end in iter_run_bounds(before[:-1] * parts // (before[-1] + 1)):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each item starts when they are laid end to end, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """List every element of items of these sizes: which item it is in, and where in that item."""
    item = np.repeat(np.arange(len(sizes)), sizes)
    return item, np.arange(len(item)) - sizes_to_offsets(sizes)[item]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal values."""
    starts = np.flatnonzero(mark_run_starts(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def iter_shard_indices(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, ascending, with the indexes at which it does."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return (
        (int(shards[order[start]]), order[start:end])
        for start, end in iter_run_bounds(shards[order])
    )


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of non-negative integers: return one index per distinct row, and each row's number among those."""
    key = np.zeros(len(columns[0]), np.int64)
    bound = 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if bound * width >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            bound = len(values)
        key *= width
        key += column
        bound *= width
    order = np.argsort(key)
    first = mark_run_starts(key[order])
    key[order] = np.cumsum(first) - 1
    return order[first], key


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits whose upper half is well mixed."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    mixed = (values.astype(np.uint64, copy=False) + np.uint64(1)) * golden_ratio
    mixed ^= mixed >> np.uint64(32)
    return mixed * golden_ratio


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a binary array without nulls as its bytes end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut the memory of an array into binary values, at offsets that count its elements."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def pack(*columns: np.ndarray | bytes, level: int = 1) -> bytes:
    """Compress integer arrays and byte strings into one value, a fraction of their size as shuffled rows.

    Integers are stored byte plane by byte plane, so that the nearly constant high bytes cost little.
    """
    header, planes = [len(columns)], []
    for column in columns:
        if isinstance(column, bytes):
            header += [len(column), -1]
            planes.append(column)
        else:
            values = np.ascontiguousarray(column, "<i8").view("<u8")
            width = (int(values.max(initial=0)).bit_length() + 7) // 8
            header += [len(values), width]
            planes += [
                values.view(np.uint8)[plane::8].tobytes() for plane in range(width)
            ]
    planes.insert(0, np.array(header, "<i8").tobytes())
    stream = zstandard.ZstdCompressor(level).compressobj(size=sum(map(len, planes)))
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def unpack(packed: bytes) -> list:
    """Restore the columns given to ``pack``; integers come back as int64."""
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:8], "little")
    at, columns = 8 + 16 * count, []
    for size, width in np.frombuffer(data, "<i8", 2 * count, 8).reshape(-1, 2).tolist():
        if width < 0:
            columns.append(data[at : at + size])
        else:
            values = np.zeros(size, "<i8")
            for plane in range(width):
                values.view(np.uint8)[plane::8] = np.frombuffer(
                    data, np.uint8, size, at + plane * size
                )
            columns.append(values)
        at += size * abs(width)
    return columns
