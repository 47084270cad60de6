"""Partition a corpus so that identical text windows land in the same shard, and remove the matched spans.

A window's *anchor* is its lowest-hashing n-gram of symbols (a minimizer: Roberts et al., 2004).
Identical windows have the same anchor at the same offset. Adjacent windows usually share an anchor
too, and are shuffled together as one *passage*, with the anchor as the partition key. Each shard
can then find all duplicates of its windows independently, by comparing the text itself.

Two measures limit skew without affecting which duplicates are found. First, only the first few of
many identical passages are searched, since the rest are known duplicates: they are pruned before
the shuffle, and again as they stream into their shard. Second, n-grams that are frequent in a sample
rank last as anchors, so a window extending beyond a common passage is partitioned by its rarer part.
"""

import struct
from bisect import insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.llm.arrays import (
    BLOCK_BYTES,
    split_batches,
    iter_shard_indices,
    mark_run_starts,
    sizes_to_offsets,
    pack,
    hash_integers,
    unpack,
)
from dayshare.llm.corpus import group_by_shard, compute_shard_count

RUNS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
TEXT_PER_SHARD = 4 << 20

# An n-gram is frequent if its document count in the sample reaches the threshold (about 2,000 in the full corpus).
_SAMPLING_INTERVAL = 256
_SAMPLE_FREQUENCY_THRESHOLD = 8
_MAX_FREQUENT = 1 << 20

_SYMBOL_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIERS = hash_integers(np.arange(32)) | 1
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_PASSAGE_BATCH_SCHEMA = pa.schema(
    {"shard": pa.int32(), "passages": pa.binary(), "settled": pa.binary()}
)

# At high shard counts, batches hold too few passages to be worth compressing. Each passage then has a fixed header.
_COMPRESSION_THRESHOLD = 6
_PLAIN, _HEADER = b"\0", "<IqIIII"

# Maximum number of copies of a passage emitted per block and searched per shard.
_MAX_COPIES_SENT = 2
_MAX_COPIES_SEARCHED = 16

Span = tuple[int, int, int]


class Passage(NamedTuple):
    """Consecutive windows of a document that share an anchor. Offsets and sizes are measured in symbols."""

    content: bytes
    doc_id: int
    start: int
    size: int
    anchor_at: int
    anchor_hash: int


@dataclass(frozen=True)
class Dealer:
    """Partitions windows of ``window`` symbols (words or bytes) into shards.

    With ``spare_first_document``, a passage is not a duplicate in the lowest-id document that contains it.
    With ``min_words``, a string shorter than ``window`` bytes also counts as a window if it has that many words.
    """

    window: int
    anchor: int
    in_words: bool
    spare_first_document: bool = False
    shards: int = 1
    frequent: bytes = b""
    min_words: int | None = None

    def fitted(self, texts: DataFrame) -> "Dealer":
        """Return a copy with the shard count and frequent n-grams fitted to the output of ``select_document_texts``."""

        def count_ngrams(batches):
            for block in split_batches(batches, "text", BLOCK_BYTES // 4):
                chunks = (
                    chunk
                    for text in block["text"].to_pylist()
                    for _, chunk in self._parts(text)
                )
                hashes = np.concatenate(
                    [
                        np.zeros(0, np.uint64),
                        *map(np.unique, map(self._run_hashes, chunks)),
                    ]
                )
                yield pa.record_batch(
                    list(np.unique(hashes.view(np.int64), return_counts=True)),
                    ["run", "n"],
                )

        sample = texts.filter(F.pmod(F.xxhash64("doc_id"), _SAMPLING_INTERVAL) == 0)
        counts = (
            sample.mapInArrow(count_ngrams, "run long, n long")
            .groupBy("run")
            .agg(F.sum("n").alias("n"))
        )
        frequent = (
            counts.filter(F.col("n") >= _SAMPLE_FREQUENCY_THRESHOLD)
            .orderBy(F.desc("n"), "run")
            .limit(_MAX_FREQUENT)
        )
        n_shards = compute_shard_count(
            texts, texts.agg(F.sum(F.length("text"))).first()[0] or 0, TEXT_PER_SHARD
        )
        return replace(
            self,
            shards=n_shards,
            frequent=frequent.toArrow()["run"].to_numpy().tobytes(),
        )

    def deal(self, texts: DataFrame) -> DataFrame:
        """Return passage batches: ``shard`` plus packed ``passages`` or the ``settled`` spans of pruned duplicates."""

        def build_passage_batches(batches):
            for block in split_batches(batches, "text", 2 * BLOCK_BYTES):
                collector = _PassageCollector(
                    _MAX_COPIES_SENT, self.spare_first_document
                )
                for doc_id, text in zip(
                    block["doc_id"].to_pylist(), block["text"].to_pylist()
                ):
                    collector.add(self.passages(doc_id, text))
                retained = collector.kept()
                shard_hashes = (
                    hash_integers(
                        np.array(
                            [passage.anchor_hash for passage in retained], np.uint64
                        )
                    )
                    >> 32
                )
                passage_batches = [
                    {
                        "shard": shard,
                        "passages": _pack_passages(
                            [retained[index] for index in indices.tolist()]
                        ),
                    }
                    for shard, indices in iter_shard_indices(shard_hashes % self.shards)
                ]
                if collector.surplus:
                    spans = pack(*_merge_spans(collector.surplus))
                    passage_batches.append(
                        {"shard": crc32(spans) % self.shards, "settled": spans}
                    )
                yield pa.RecordBatch.from_pylist(passage_batches, _PASSAGE_BATCH_SCHEMA)

        # Which copies are emitted depends on the blocks, so sort to keep them deterministic across task retries.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        return sorted_texts.mapInArrow(
            build_passage_batches, "shard int, passages binary, settled binary"
        )

    def search(
        self,
        passage_batches: DataFrame,
        find_spans: Callable[[list[Passage], list[bytes]], Iterable[Span]],
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``end`` for pruned duplicates and each shard's ``find_spans`` matches.

        ``find_spans`` receives the shard's passages and the ``stored`` values of any rows added to ``passage_batches``.
        """
        spare_first_document = self.spare_first_document

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            collector = _PassageCollector(_MAX_COPIES_SEARCHED, spare_first_document)
            stored = []
            names = ["doc_id", "start", "end"]
            for batch in batches:
                collector.add(unpack_passages(batch))
                stored += (
                    batch["stored"].drop_null().to_pylist()
                    if "stored" in batch.column_names
                    else []
                )
                for spans in (
                    _merge_spans(collector.surplus),
                    *map(unpack, batch["settled"].drop_null().to_pylist()),
                ):
                    yield pa.record_batch(spans, names)
                collector.surplus.clear()
            yield pa.record_batch(
                _merge_spans(list(find_spans(collector.kept(), stored))), names
            )

        return group_by_shard(passage_batches).applyInArrow(
            search_shard, "doc_id long, start long, end long"
        )

    def passages(self, doc_id: int, text: bytes) -> Iterator[Passage]:
        """Return passages covering every window of a text. Words are joined with a single space."""
        passages = self._passages_by_part(doc_id, text)
        return _merge_by_anchor(passages, text) if self.min_words else passages

    def _passages_by_part(self, doc_id: int, text: bytes) -> Iterator[Passage]:
        for chunk_offset, symbols in self._parts(text):
            hashes = self._run_hashes(symbols)
            is_frequent = self._is_frequent[hashes >> 8 & len(self._is_frequent) - 1]
            ranks = (
                is_frequent.astype(np.uint64) << 63
                | hashes >> 33 << 32
                | np.arange(len(hashes), dtype=np.uint64)
            )
            for start, end, anchor in (
                *self._full_windows(symbols, ranks),
                *self._wordy_windows(symbols, ranks),
            ):
                content = (
                    b" ".join(symbols[start:end])
                    if self.in_words
                    else symbols[start:end]
                )
                yield Passage(
                    content,
                    doc_id,
                    chunk_offset + start,
                    end - start,
                    anchor - start,
                    hashes.item(anchor),
                )

    def _full_windows(
        self, symbols: Sequence, ranks: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return (start, end, anchor) for each run of full-length windows that share an anchor."""
        if len(symbols) < self.window:
            return ()
        anchors = _sliding_reduce(
            ranks, self.window - self.anchor + 1, np.minimum
        ).astype(np.uint32)
        starts = np.flatnonzero(mark_run_starts(anchors))
        ends = (starts[1:] + self.window - 1).tolist() + [len(symbols)]
        return zip(starts.tolist(), ends, anchors[starts].tolist())

    def _wordy_windows(
        self, text: bytes, ranks: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Like ``_full_windows``, but for shorter windows of ``min_words`` words plus surrounding whitespace.

        A duplicate may share as little as one byte of the first and last words, so the anchor lies between those bytes.
        """
        if not self.min_words:
            return ()
        word_boundaries = np.flatnonzero(
            np.diff(_IS_SPACE[np.frombuffer(b" " + text + b" ", np.uint8)])
        )
        starts = np.append(word_boundaries[::2], len(text))
        ends = np.append(0, word_boundaries[1::2])
        first_word = np.arange(len(starts) - self.min_words)
        first_word = first_word[
            starts[first_word + self.min_words - 1] - ends[first_word + 1] + 2
            < self.window
        ]
        if not len(first_word):
            return ()
        bounds = np.column_stack(
            [
                ends[first_word + 1] - 1,
                starts[first_word + self.min_words - 1] + 2 - self.anchor,
            ]
        )
        anchors = np.minimum.reduceat(np.append(ranks, ranks[-1]), bounds.ravel())[
            ::2
        ].astype(np.uint32)
        run_starts = np.flatnonzero(mark_run_starts(anchors))
        next_word = (
            first_word[np.append(run_starts[1:], len(first_word)) - 1] + self.min_words
        )
        return zip(
            ends[first_word[run_starts]].tolist(),
            starts[next_word].tolist(),
            anchors[run_starts].tolist(),
        )

    def _parts(self, text: bytes) -> Iterator[tuple[int, Sequence]]:
        """Split a text's symbols into overlapping chunks so that each full-length window falls in exactly one."""
        symbols = text.split() if self.in_words else text
        min_length = (
            min(self.window, 2 * self.min_words - 1) if self.min_words else self.window
        )
        for start in range(0, len(symbols) - min_length + 1, _SYMBOL_BATCH_SIZE):
            yield start, symbols[start : start + _SYMBOL_BATCH_SIZE + self.window - 1]

    def _run_hashes(self, symbols: Sequence) -> np.ndarray:
        codes = (
            np.fromiter(map(crc32, symbols), np.uint64)
            if self.in_words
            else np.frombuffer(symbols, np.uint8)
        )
        factors = iter(_HASH_MULTIPLIERS)
        return hash_integers(
            _sliding_reduce(
                codes.astype(np.uint64), self.anchor, lambda a, b: a * next(factors) + b
            )
        )

    @cached_property
    def _is_frequent(self) -> np.ndarray:
        """Sparse lookup table flagging frequent n-grams by hash. The few false positives just rank last too."""
        hashes = np.frombuffer(self.frequent, np.uint64)
        table = np.zeros(1 << (15 * len(hashes)).bit_length(), bool)
        table[hashes >> 8 & len(table) - 1] = True
        return table


class _PassageCollector:
    """Retains the first few occurrences of each passage and records the rest as spans in ``surplus``."""

    def __init__(self, max_copies: int, spare_first_document: bool):
        self._keep = max_copies
        self._spare_first_document = spare_first_document
        self._places: dict[tuple[bytes, int], list[tuple]] = defaultdict(list)
        self.surplus: list[Span] = []

    def add(self, passages: Iterable[Passage]) -> None:
        for passage in passages:
            locations = self._places[passage.content, passage.anchor_at]
            insort(locations, passage[1:])
            if len(locations) > self._keep and not (
                self._spare_first_document and locations[-1][0] == locations[0][0]
            ):
                doc_id, start, size, *_ = locations.pop()
                self.surplus.append((doc_id, start, start + size))

    def kept(self) -> list[Passage]:
        return [
            Passage(content, *location)
            for (content, _), locations in self._places.items()
            for location in locations
        ]


def unpack_passages(passage_batches: pa.RecordBatch | pa.Table) -> Iterator[Passage]:
    """Unpack a shard's passages, one batch at a time."""
    for value in passage_batches["passages"].drop_null():
        payload = value.as_py()
        yield from (
            _unpack_uncompressed_passages(payload)
            if payload.startswith(_PLAIN)
            else _unpack_compressed_passages(payload)
        )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``: each document's flattened (start, end) pairs, which may overlap, or null if it has none."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("spans")
    )
    return docs.join(spans_by_doc, "doc_id", "left")


def maximal_runs(spans: list[int] | None) -> list[tuple[int, int]]:
    """Merge one document's adjacent or overlapping spans."""
    merged = []
    for start, end in sorted(zip(spans[::2], spans[1::2])) if spans else ():
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def get_remaining_segments(
    symbols: Sequence, removed_spans: list[tuple[int, int]]
) -> list[Sequence]:
    """Return the segments before, between and after the removed spans."""
    bounds = [0, *(bound for span in removed_spans for bound in span), len(symbols)]
    return [symbols[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _merge_by_anchor(passages: Iterable[Passage], text: bytes) -> Iterator[Passage]:
    """Merge a text's passages that share an anchor position, so they do not match each other."""
    merged = {}
    for passage in passages:
        anchor = passage.start + passage.anchor_at
        if other := merged.get(anchor):
            start = min(passage.start, other.start)
            end = max(passage.start + passage.size, other.start + other.size)
            passage = Passage(
                text[start:end],
                passage.doc_id,
                start,
                end - start,
                anchor - start,
                passage.anchor_hash,
            )
        merged[anchor] = passage
    return iter(merged.values())


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _pack_passages(passages: list[Passage]) -> bytes:
    """Serialise passages, omitting consecutive duplicate content if compressed. 32 hash bits suffice within a shard."""
    contents, *columns, hashes = zip(*passages)
    columns.append([anchor_hash & 0xFFFFFFFF for anchor_hash in hashes])
    if len(passages) < _COMPRESSION_THRESHOLD:
        records = (
            struct.pack(_HEADER, len(text), *fields) + text
            for text, *fields in zip(contents, *columns)
        )
        return _PLAIN + b"".join(records)
    contents = [
        b"" if content == previous else content
        for previous, content in zip((b"", *contents), contents)
    ]
    return pack(
        b"".join(contents), *np.array([list(map(len, contents)), *columns]), level=3
    )


def _unpack_uncompressed_passages(payload: bytes) -> Iterator[Passage]:
    offset = len(_PLAIN)
    while offset < len(payload):
        length, *fields = struct.unpack_from(_HEADER, payload, offset)
        offset += struct.calcsize(_HEADER) + length
        yield Passage(payload[offset - length : offset], *fields)


def _unpack_compressed_passages(payload: bytes) -> Iterator[Passage]:
    text, lengths, *columns = unpack(payload)
    content = b""
    offsets = sizes_to_offsets(lengths).tolist()
    for start, end, *fields in zip(
        offsets, offsets[1:], *(column.tolist() for column in columns)
    ):
        content = text[start:end] or content
        yield Passage(content, *fields)


def _merge_spans(spans: list[Span]) -> list[np.ndarray]:
    """Merge adjacent or overlapping spans within each document; return their document ids, starts and ends."""
    doc_ids, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(doc_idx << 32 | starts)
    ends = np.sort(doc_idx << 32 | ends)
    is_run_start = starts > np.concatenate(([-1], ends[:-1]))
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return [doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
