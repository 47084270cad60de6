"""Pack documents into training sequences that all have the same source mixture.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
every cycle a queue is credited its share of one window and emits as many whole tokens as its credit
covers. The remainder (its deficit) carries over to the next cycle. The stream is split into windows.

The credit and deficit after any number of cycles depend only on the queue totals, so each task can
resume the schedule exactly where the preceding partitions end, without waiting for them.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.llm.arrays import (
    binary_array,
    split_batches,
    mark_run_starts,
    expand_sizes,
    flatten,
)
from dayshare.llm.bpe import TOKEN_DTYPE, Tokenizer
from dayshare.llm.corpus import deduplicate_by_key, to_utf8_bytes, with_offsets
from dayshare.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = 1024,
    end_id: int = 0,
    shares: Mapping[str, float] | None = None,
    grain: int = 1,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and split them into pieces that fill all but the last sequence.

    Each piece has ``doc_id``, ``source``, ``start`` (within its document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (within that sequence). Every token belongs to exactly one piece.

    Args:
        shares: Target fraction of each window, by source. Unlisted sources (all of them by default)
            split the remainder in proportion to their sizes. No tokens are repeated or dropped: when
            a queue is exhausted, the others keep their relative proportions.
        grain: Queues emit tokens in multiples of this value. A larger grain keeps longer spans of
            a document contiguous, but lets a window deviate from the shares by that many tokens.
        max_queues: How many of the largest sources get a dedicated queue; those in ``shares`` always do.
            All other sources share one queue with the documents whose ``source`` is null or missing.

    Null or empty text yields the single token ``end_id``. Document ids are deduplicated and null ids are dropped.
    """
    shares = dict(shares or {})
    if (
        min(window, grain) < 1
        or any(share <= 0 for share in shares.values())
        or math.fsum(shares.values()) > 1
    ):
        raise ValueError(
            "window, grain and shares must be positive, and the shares can sum to 1 at most"
        )
    storage_dtype = (
        np.dtype("<u2")
        if max(len(tokenizer.labels) - 1, end_id) < 1 << 16
        else TOKEN_DTYPE
    )
    tokens = materialize(
        _tokenise_documents(deduplicate_by_key(docs), tokenizer, end_id, storage_dtype),
        "tokens",
    )

    sources, totals = _plan_queues(tokens, list(shares), max_queues)
    schedule = Schedule.of(
        totals, _compute_queue_weights(sources, totals, shares), window, grain
    )
    queue = F.coalesce(
        F.array_position(F.lit(sources[1:]).cast("array<string>"), F.col("source")),
        F.lit(0),
    )

    def split_into_pieces(batches):
        for block in split_batches(batches, "ids", 1 << 21):
            queues, offsets, sizes = (
                block[name].to_numpy() for name in ("queue", "offset", "doc_tokens")
            )
            doc_idx, start, length, position = schedule.pieces(queues, offsets, sizes)
            ids = binary_array(
                flatten(block["ids"])[0].view(storage_dtype).astype(TOKEN_DTYPE),
                np.append(0, np.cumsum(length)),
            )
            doc_columns = {
                name: block[name].take(doc_idx) for name in ("doc_id", "source")
            }
            placement = {
                "doc_tokens": sizes[doc_idx],
                "sequence_id": position // window,
                "offset": position % window,
            }
            yield pa.record_batch(
                {
                    **doc_columns,
                    "start": start,
                    "length": length,
                    "ids": ids,
                    **placement,
                }
            )

    return with_offsets(
        tokens.withColumn("queue", queue), "queue", F.col("doc_tokens")
    ).mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``ids`` (padded to ``window``), ``n_tokens`` (unpadded) and ``pieces``.

    ``pieces`` lists each piece's offset, document id and start in order, so a trainer can build attention masks.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        window * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        piece_metadata.alias("pieces"),
    )


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule over queues of known length.

    A queue's cumulative credit is its weight times a shared virtual clock. The clock advances so that
    each cycle allocates one window, so it speeds up whenever a queue is exhausted: starting at cycle
    ``phase_cycles[i]``, it increases from ``phase_clocks[i]`` by ``phase_speeds[i]`` per cycle.
    """

    totals: np.ndarray
    weights: np.ndarray
    window: int
    grain: int
    phase_cycles: np.ndarray
    phase_clocks: np.ndarray
    phase_speeds: np.ndarray

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, window: int, grain: int = 1
    ) -> "Schedule":
        """Build a schedule from each queue's token count and positive weight."""
        finish_times = totals / weights
        clocks = np.unique(
            np.append(finish_times[finish_times < finish_times.max()], 0)
        )
        cycles = np.minimum(totals, weights * clocks[:, None]).sum(axis=1) / window
        active_weight = (weights * (finish_times > clocks[:, None])).sum(axis=1)
        return cls(
            totals,
            weights,
            window,
            grain,
            cycles,
            clocks,
            window / np.maximum(active_weight, weights.min()),
        )

    def clock(self, cycles: np.ndarray) -> np.ndarray:
        """Return the virtual time after each given number of cycles."""
        phase = np.searchsorted(self.phase_cycles, cycles, side="right") - 1
        return (
            self.phase_clocks[phase]
            + (cycles - self.phase_cycles[phase]) * self.phase_speeds[phase]
        )

    def sent(self, queues: np.ndarray | int, clock: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted by time ``clock``: its credit minus its deficit."""
        credit = self.weights[queues] * clock
        return np.minimum(
            self.totals[queues], np.floor(credit / self.grain) * self.grain
        ).astype(np.int64)

    def pieces(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the documents at the given queue offsets on round-robin turn and window boundaries.

        Returns, in order, each piece's document index, start within the document, length and stream position.
        """
        doc_idx, cycle = self._turns(queues, offsets, sizes)
        queue = queues[doc_idx]
        start_time = self.clock(cycle)
        end_time = self.clock(cycle + 1)
        turn_start = self.sent(queue, start_time)
        low = np.maximum(turn_start, offsets[doc_idx])
        high = np.minimum(self.sent(queue, end_time), (offsets + sizes)[doc_idx])
        position = low - turn_start
        for other_queue in range(len(self.totals)):
            position += self.sent(
                other_queue, np.where(other_queue < queue, end_time, start_time)
            )

        end = position + high - low
        turn, step = expand_sizes(
            np.where(
                low < high, (end - 1) // self.window - position // self.window + 1, 0
            )
        )
        window_start = (position[turn] // self.window + step) * self.window
        start = np.maximum(position[turn], window_start)
        end = np.minimum(end[turn], window_start + self.window)
        return (
            doc_idx[turn],
            (low - offsets[doc_idx] - position)[turn] + start,
            end - start,
            start,
        )

    def _turns(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List candidate (document, cycle) pairs, enumerating by token if a document has fewer tokens than cycles."""
        first_cycle = self._cycle_of(queues, offsets)
        n_cycles = self._cycle_of(queues, offsets + sizes - 1) - first_cycle + 1
        doc_idx, step = expand_sizes(np.minimum(n_cycles, sizes))
        cycle = first_cycle[doc_idx] + step
        is_sparse = (n_cycles > sizes)[doc_idx]
        cycle[is_sparse] = self._cycle_of(
            queues[doc_idx[is_sparse]], offsets[doc_idx[is_sparse]] + step[is_sparse]
        )
        is_run_start = mark_run_starts(doc_idx, cycle)
        return doc_idx[is_run_start], cycle[is_run_start]

    def _cycle_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the cycle in which each token is emitted by inverting the clock, then correcting for rounding."""
        due_time = (offsets // self.grain + 1) * self.grain / self.weights[queues]
        phase = np.searchsorted(self.phase_clocks, due_time, side="right") - 1
        cycles_into_phase = (due_time - self.phase_clocks[phase]) / self.phase_speeds[
            phase
        ]
        cycle = (self.phase_cycles[phase] + cycles_into_phase).astype(np.int64)
        cycle -= self.sent(queues, self.clock(cycle)) > offsets
        return cycle + (self.sent(queues, self.clock(cycle + 1)) <= offsets)


def _tokenise_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    def encode_blocks(batches):
        for block in split_batches(batches, "text"):
            data, offsets = flatten(tokenizer.encode(block["text"]))
            ids = np.insert(
                data.view(TOKEN_DTYPE).astype(storage_dtype),
                offsets[1:] // TOKEN_DTYPE.itemsize,
                end_id,
            )
            offsets = offsets // TOKEN_DTYPE.itemsize + np.arange(len(offsets))
            columns = [
                block["doc_id"],
                block["source"],
                np.diff(offsets),
                binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "source", "doc_tokens", "ids"])

    source = (
        F.col("source") if "source" in map(str.lower, docs.columns) else F.lit(None)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        source.cast("string").alias("source"),
        to_utf8_bytes("text").alias("text"),
    )
    return texts.mapInArrow(
        encode_blocks, "doc_id long, source string, doc_tokens long, ids binary"
    )


def _plan_queues(
    tokens: DataFrame, named_sources: list[str], max_queues: int
) -> tuple[list[str | None], np.ndarray]:
    """Return each queue's source and token count. The shared queue comes first."""
    source_sizes = (
        tokens.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("n"))
    )
    ranked = source_sizes.orderBy(
        F.col("source").isin(named_sources).desc(), F.desc("n"), "source"
    )
    dedicated = dict(ranked.limit(max_queues + len(named_sources)).collect())
    total_tokens = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    return [None, *dedicated], np.array(
        [total_tokens - sum(dedicated.values()), *dedicated.values()]
    )


def _compute_queue_weights(
    sources: list[str | None], totals: np.ndarray, shares: dict[str, float]
) -> np.ndarray:
    unlisted_tokens = sum(
        total for source, total in zip(sources, totals) if source not in shares
    )
    remaining_share = 1 - math.fsum(shares.values())
    if unlisted_tokens and remaining_share < 1e-9:
        raise ValueError(
            "the shares leave no room for the sources that they do not name"
        )
    size_weights = [
        remaining_share * total / unlisted_tokens if total and unlisted_tokens else 1.0
        for total in totals
    ]
    return np.array(
        [shares.get(source, weight) for source, weight in zip(sources, size_weights)]
    )
