"""Size-tiered sparse suffix arrays, based on the logarithmic method (Bentley and Saxe, 1980).

Only suffixes that start at anchors are indexed. Every occurrence of a duplicate window has an anchor
at the same offset, so extending matches in both directions from the anchors finds every duplicate byte.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dayshare.llm.arrays import expand_sizes, sizes_to_offsets, pack, unpack
from dayshare.llm.passages import Passage, Span


class Suffix(NamedTuple):
    """The bytes starting at a document position (``ahead``) and the preceding bytes, reversed (``behind``)."""

    ahead: bytes
    behind: bytes
    doc_id: int
    position: int


@dataclass(frozen=True)
class SuffixArray:
    """Passages concatenated in ``text``, with one row of ``entries`` per passage, sorted by suffix.

    Each row holds three offsets into ``text`` (passage start, suffix start and their common end),
    followed by the document id and the suffix's position in that document.
    """

    text: bytes
    entries: np.ndarray

    @classmethod
    def of(cls, passages: Sequence[Passage]) -> "SuffixArray":
        """Build a suffix array over the anchor positions of a batch of passages."""
        contents, *metadata, _ = zip(*passages)
        doc_ids, starts, sizes, anchors = np.array(metadata, np.int64)
        offsets = sizes_to_offsets(sizes)[:-1]
        entries = np.column_stack(
            [offsets, offsets + anchors, offsets + sizes, doc_ids, starts + anchors]
        )
        return cls(b"".join(contents), entries)._sorted()

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixArray":
        """Deserialise the output of ``to_bytes``."""
        text, *columns = unpack(data)
        return cls(text, np.column_stack(columns))

    def to_bytes(self) -> bytes:
        """Serialise and compress the array for storage."""
        return pack(self.text, *self.entries.T, level=3)

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two arrays. This takes linear time because the sort detects and merges the two sorted runs."""
        shifted_entries = other.entries + len(self.text) * np.array([1, 1, 1, 0, 0])
        return SuffixArray(
            self.text + other.text, np.vstack([self.entries, shifted_entries])
        )._sorted()

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes of every suffix, in sorted order."""
        return (
            np.frombuffer(self.text, np.uint8)[self.entries[:, 1:2] + np.arange(size)]
            .view(f"S{size}")
            .ravel()
        )

    def suffixes(self, rows: np.ndarray) -> Iterator[Suffix]:
        """Yield a ``Suffix`` for each entry selected by ``rows``."""
        for passage_start, start, end, doc_id, position in self.entries[rows].tolist():
            yield Suffix(
                self.text[start:end],
                self.text[passage_start:start][::-1],
                doc_id,
                position,
            )

    def _sorted(self) -> "SuffixArray":
        suffixes = [
            self.text[start:end] for start, end in self.entries[:, 1:3].tolist()
        ]
        return SuffixArray(
            self.text,
            self.entries[sorted(range(len(suffixes)), key=suffixes.__getitem__)],
        )


class TieredSuffixArrays:
    """An index with at most one suffix array per power-of-two size tier, so each suffix is merged O(log n) times."""

    def __init__(
        self,
        min_length: int,
        anchor_length: int,
        levels: Iterable[SuffixArray] = (),
        min_words: int | None = None,
    ):
        self.min_length = min_length
        self.min_words = min_words
        self.anchor = anchor_length
        self.levels: dict[int, SuffixArray] = {}
        for level in levels:
            self.insert(level)

    def insert(self, array: SuffixArray) -> None:
        """Insert an array, repeatedly merging it with the array in its size tier until it reaches an empty tier."""
        while (level := len(array.entries).bit_length()) in self.levels:
            array = self.levels.pop(level).merged(array)
        self.levels[level] = array

    def scan(self, batch: SuffixArray) -> Iterator[Span]:
        """Yield ``(doc_id, start, end)`` for both sides of each long match within the batch or against a level.

        The batch is merge-scanned against each level in suffix order. Only suffixes that start with
        the same anchor are candidates for a long match.
        """
        prefixes, inverse, counts = np.unique(
            batch.prefixes(self.anchor), return_inverse=True, return_counts=True
        )
        candidates = []
        for level in self.levels.values():
            level_prefixes = level.prefixes(self.anchor)
            lower_bounds = np.searchsorted(level_prefixes, prefixes)
            match_counts = (
                np.searchsorted(level_prefixes, prefixes, side="right") - lower_bounds
            )
            prefix_ids, offsets = expand_sizes(match_counts)
            candidates += level.suffixes(lower_bounds[prefix_ids] + offsets)
            counts += match_counts
        suffixes_by_anchor = defaultdict(list)
        for suffix in (*candidates, *batch.suffixes(counts[inverse] > 1)):
            suffixes_by_anchor[suffix.ahead[: self.anchor]].append(suffix)
        for suffixes in suffixes_by_anchor.values():
            yield from _find_long_matches(
                sorted(suffixes), self.min_length, self.min_words
            )


def _find_long_matches(
    suffixes: list[Suffix], min_length: int, min_words: int | None
) -> Iterator[Span]:
    """Yield the spans of long matches among sorted suffixes, extended left and right, without comparing all pairs.

    Suffixes with a longest common prefix (LCP) of ``depth`` bytes form an interval. Within it, a suffix's
    longest left match is with a neighbour when sorted by reversed left context. A match is long if it
    has at least ``min_length`` bytes, or at least ``min_words`` words when that is set.
    """

    def is_long_match(suffix: Suffix, left_length: int, right_length: int) -> bool:
        if min_bytes <= left_length + right_length < min_length:
            return (
                len(
                    (
                        suffix.behind[:left_length][::-1] + suffix.ahead[:right_length]
                    ).split()
                )
                >= min_words
            )
        return left_length + right_length >= min_length

    min_bytes = min(min_length, 2 * min_words - 1) if min_words else min_length
    lcp = [_common_prefix_length(a.ahead, b.ahead) for a, b in pairwise(suffixes)]
    left_contexts = [suffix.behind for suffix in suffixes]
    left_extents, right_extents = defaultdict(int), {}
    intervals = [(0, len(suffixes))]
    while intervals:
        low, high = intervals.pop()
        depth = min(lcp[low : high - 1])
        candidates = [
            index
            for index in range(low, high)
            if len(left_contexts[index]) + depth >= min_bytes
        ]
        for pair in pairwise(sorted(candidates, key=left_contexts.__getitem__)):
            if is_long_match(
                suffixes[pair[0]],
                left_length := _common_prefix_length(
                    left_contexts[pair[0]], left_contexts[pair[1]]
                ),
                depth,
            ):
                for index in pair:
                    left_extents[index], right_extents[index] = (
                        max(left_extents[index], left_length),
                        depth,
                    )
        boundaries = [
            low,
            *(index + 1 for index in range(low, high - 1) if lcp[index] == depth),
            high,
        ]
        intervals += [
            (start, end) for start, end in pairwise(boundaries) if end - start > 1
        ]
    for index, right_length in right_extents.items():
        _, _, doc_id, position = suffixes[index]
        yield doc_id, position - left_extents[index], position + right_length


def _common_prefix_length(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )
