"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini, 2017)."""

from collections.abc import Buffer, Sequence
from typing import NamedTuple

import numpy as np

from dayshare.llm.arrays import mark_run_starts, sizes_to_offsets

NOT_FOUND = -1

# A lookup makes dozens of passes over its n-grams, so batches are sized to fit in the CPU cache.
_NGRAM_BATCH_SIZE = 1 << 14

# Lookup table from each byte value to the positions of its set bits, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(largest / size)`` bits per value.

    The low ``width`` bits of the values are bit-packed. Value i sets bit ``i + (value >> width)``
    of the high bitmap, whose cumulative counts support select queries on both ones and zeros.
    """

    ARRAYS = 4

    def __init__(
        self,
        header: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        counts: np.ndarray,
    ):
        self.size, self.width, self.largest = header.view(np.int64).tolist()
        self._lows = np.ndarray(len(lows) - 7, "<i8", lows, strides=1)
        self._highs = highs.view(np.uint64)
        self._counts = counts.view(np.uint32).reshape(2, -1)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode the values as the byte arrays that the constructor takes."""
        values = values.astype("<i8")
        largest = int(values.max(initial=0))
        width = min(56, max(0, (largest // max(len(values), 1)).bit_length() - 1))
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        high_bits = np.zeros(((largest >> width) + len(values)) // 64 * 64 + 64, bool)
        high_bits[(values >> width) + np.arange(len(values))] = True
        highs = np.packbits(high_bits, bitorder="little")
        ones_before = sizes_to_offsets(np.bitwise_count(highs.view(np.uint64)))
        counts = np.concatenate(
            [64 * np.arange(len(ones_before)) - ones_before, ones_before]
        ).astype(np.uint32)
        header = np.array([len(values), width, largest], np.int64)
        lows = np.pad(np.packbits(low_bits, bitorder="little"), (0, 8))
        return [header.view(np.uint8), lows, highs, counts.view(np.uint8)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(1, indices) - indices << self.width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value at or above each target, and whether it is an exact match."""
        bucket = np.minimum(targets, self.largest) >> self.width
        target_lows = targets & (1 << self.width) - 1
        start = np.where(
            bucket > 0, self._select(0, np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        end = self._select(0, bucket) - bucket
        start[targets > self.largest] = self.size
        for bit in reversed(range(int((end - start).max(initial=0)).bit_length())):
            active = np.flatnonzero(end - start >= 1 << bit)
            active_start = start[active]
            start[active] = active_start + (1 << bit) * (
                self._low(active_start + (1 << bit) - 1) < target_lows[active]
            )
        return start, (start < end) & (self._low(start) == target_lows)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` in the high bitmap, for each zero-based rank k."""
        ranks = ranks.astype(np.uint32)
        word_indices = np.searchsorted(self._counts[bit], ranks, side="right") - 1
        words = self._highs[word_indices] if bit else ~self._highs[word_indices]
        ranks = (ranks - self._counts[bit][word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8):
            lower_popcount = np.bitwise_count(words >> bit_offsets & (1 << half) - 1)
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            bit_offsets += np.uint8(half) * in_upper_half
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BIT_POSITIONS[(words >> bit_offsets).astype(np.uint8), ranks]
        )


class _TrieLevel(NamedTuple):
    """The n-grams of one order. The children of node p in the previous level start at ``pointers[p]``.

    A node stores its last word's id plus one, offset by the last value before its sibling range.
    This keeps the whole level increasing, so a lookup is a search relative to the context's offset.
    """

    pointers: EliasFano
    words: EliasFano

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        is_run_start = mark_run_starts(parents)
        start = self.pointers[parents[is_run_start]]
        end = self.pointers[parents[is_run_start] + 1]
        context_indices = np.cumsum(is_run_start) - 1
        # ``words`` has an extra leading zero, so ``words[start]`` is the value just before the sibling range.
        successors, is_match = self.words.successor(
            self.words[start][context_indices] + word_ids + 1
        )
        return np.where(
            is_match & (successors <= end[context_indices]), successors - 1, NOT_FOUND
        )


class NgramTrie:
    """A zero-copy trie over one buffer, such as a memory-mapped file. Each ``values`` array has one byte per node."""

    def __init__(self, buffer: Buffer):
        order, n_arrays = np.frombuffer(buffer, np.int64, 2).tolist()
        offsets_and_sizes = (
            np.frombuffer(buffer, np.int64, 2 * n_arrays, 16).reshape(2, -1).tolist()
        )
        arrays = iter(
            [
                np.frombuffer(buffer, np.uint8, size, offset)
                for offset, size in zip(*offsets_and_sizes)
            ]
        )
        sequences = [
            EliasFano(*(next(arrays) for _ in range(EliasFano.ARRAYS)))
            for _ in range(2 * order)
        ]
        self._levels = list(map(_TrieLevel, sequences[::2], sequences[1::2]))
        self.values = list(arrays)

    @staticmethod
    def image(ngrams: np.ndarray, values: Sequence[np.ndarray]) -> bytes:
        """Serialise a trie of distinct n-grams, given as sorted columns. Each level's nodes keep that sort order."""
        arrays, parents = [], np.zeros(1, np.int64)
        for order in range(1, len(ngrams) + 1):
            nodes = np.flatnonzero(mark_run_starts(*ngrams[:order]))
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            word_ids = np.append(0, ngrams[order - 1, nodes] + 1)
            word_ids[1:] += np.repeat(
                np.cumsum(word_ids[pointers[:-1]]), np.diff(pointers)
            )
            arrays += EliasFano.encode(pointers) + EliasFano.encode(word_ids)
            parents = nodes
        arrays += values
        padded = [array.tobytes() + bytes(-len(array) % 8) for array in arrays]
        offsets = 16 * (len(arrays) + 1) + sizes_to_offsets(list(map(len, padded)))[:-1]
        return b"".join(
            [
                np.array(
                    [len(ngrams), len(arrays), *offsets, *map(len, arrays)], np.int64
                ).tobytes(),
                *padded,
            ]
        )

    def find(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's node index at every level, or ``NOT_FOUND``.

        N-grams are given as columns. Sorting them lets common prefixes share lookups.
        """
        batches = np.array_split(
            ngrams, ngrams.shape[1] // _NGRAM_BATCH_SIZE + 1, axis=1
        )
        return list(map(np.concatenate, zip(*map(self._descend, batches))))

    def _descend(self, ngrams: np.ndarray) -> list[np.ndarray]:
        path = [np.zeros(ngrams.shape[1], np.int64)]
        for level, word_ids in zip(self._levels, ngrams):
            is_run_start = mark_run_starts(path[-1], word_ids)
            nodes = path[-1][is_run_start]
            word_ids = word_ids[is_run_start]
            found = nodes != NOT_FOUND
            nodes[found] = level.children(nodes[found], word_ids[found])
            path.append(nodes[np.cumsum(is_run_start) - 1])
        return path[1:]
