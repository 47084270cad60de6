"""An FM-index over sequences of integer symbols (Ferragina and Manzini, 2000), with batched queries.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend the match to the left by
backward search, and on failure shorten it on the right by moving to the enclosing LCP interval.
"""

import numpy as np

from dayshare.llm.arrays import factorize_rows, sizes_to_offsets

_SEPARATOR = 0


class WaveletTree:
    """A wavelet tree in matrix layout (one bitmap per level), about the size of the bit-packed symbols."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view(np.uint64)
            self._levels.append(
                (
                    words,
                    sizes_to_offsets(np.bitwise_count(words)).astype(np.int32),
                    int((~is_set).sum()),
                )
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_indices = positions >> 6
            low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            ones_rank = ones_before[word_indices] + np.bitwise_count(
                words[word_indices] & low_mask
            )
            positions = np.where(
                symbols >> bit & 1, n_zeros + ones_rank, positions - ones_rank
            )
        return positions


class FMIndex:
    """An index of sequences over the symbols 1 to ``alphabet_size - 1``, each with an owner id.

    The text and suffix array are discarded after construction.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        owners: np.ndarray,
        alphabet_size: int,
    ):
        text = np.insert(symbols.astype(np.int32), np.cumsum(sizes), _SEPARATOR)
        suffix_array, self._lcp = _build_suffix_and_lcp_arrays(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._smaller_symbols = sizes_to_offsets(
            np.bincount(text, minlength=alphabet_size)
        )
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(self._lcp),
                len(text) - _previous_smaller_indices(self._lcp[::-1])[::-1],
            ]
        )
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self._first_owner = _RangeMinimumTable(
            np.repeat(owner_ranks.astype(np.min_scalar_type(len(owners))), sizes + 1)[
                suffix_array
            ]
        )

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each query position, among sequences with a smaller owner id."""
        statistics = np.zeros(len(symbols), np.int32)
        offsets = sizes_to_offsets(sizes)
        starts, positions, owner_ranks = (
            offsets[:-1],
            offsets[1:] - 1,
            np.searchsorted(self._owners, owners),
        )
        match_lengths = np.zeros(len(sizes), np.int64)
        interval = np.stack([match_lengths, match_lengths + len(self._lcp) - 1])
        while (active := positions >= starts).any():
            starts, positions, owner_ranks, match_lengths, interval = (
                array[..., active]
                for array in (starts, positions, owner_ranks, match_lengths, interval)
            )
            extended_interval = self._smaller_symbols[
                symbols[positions]
            ] + self._transform.rank(symbols[positions], interval)
            found = extended_interval[0] < extended_interval[1]
            found[found] = (
                self._first_owner.of(*extended_interval[:, found]) < owner_ranks[found]
            )
            interval, match_lengths = (
                np.where(found, extended_interval, interval),
                match_lengths + found,
            )
            statistics[positions] = match_lengths

            must_shorten = ~found & (match_lengths > 0)
            low, high = interval[:, must_shorten]
            boundary = np.where(self._lcp[low] > self._lcp[high], low, high)
            interval[:, must_shorten], match_lengths[must_shorten] = (
                self._enclosing[:, boundary],
                self._lcp[boundary],
            )
            positions = positions - ~must_shorten
        return statistics


class _RangeMinimumTable:
    """A sparse table for range minimum queries, storing the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            previous_row = self._table[level - 1]
            self._table[level, :-half] = np.minimum(
                previous_row[:-half], previous_row[half:]
            )

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array padded with a zero at both ends.

    Each separator is treated as a distinct symbol, so no common prefix runs past the end of a sequence.
    """
    separator_counts = np.cumsum(text == _SEPARATOR)
    suffix_array, rank = factorize_rows(
        np.where(text == _SEPARATOR, separator_counts, text + separator_counts[-1])
    )
    ranks_by_level = []
    while len(suffix_array) < len(text):
        ranks_by_level.append(rank.astype(np.int32))
        suffix_array, rank = factorize_rows(
            rank, np.roll(rank, -(1 << len(ranks_by_level) - 1))
        )
    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += 1 << level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. The first value must be zero."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
