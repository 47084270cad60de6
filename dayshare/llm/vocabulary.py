"""Tokenised document blocks and a sharded vocabulary of word counts and ids.

Words are deduplicated within each block, so frequent words do not skew their shard. Each block sorts
its words by hash and each shard owns a hash range, so responses concatenated in shard order line up
with the block's word list and do not need to repeat the words.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.llm.arrays import split_batches, sizes_to_offsets, pack, unpack
from dayshare.llm.corpus import compute_shard_count
from dayshare.llm.messages import (
    BETWEEN_WORDS,
    MESSAGES,
    Mail,
    build_combined_message,
    unpack_message_numbers,
    questions,
    build_responses,
    unpack_message_words,
)
from dayshare.sources.workspace import materialize

UNKNOWN_TOKEN_ID = 0

# Document boundary markers. They are whitespace, so they cannot collide with a word.
BEGIN, END = b"\t", b" "

_WORDS_PER_SHARD = 1_000_000
_OWN_ROW = -1


class Block(NamedTuple):
    """Concatenated documents with boundary markers. ``tokens`` index into the word ``ids`` and training ``counts``."""

    doc_ids: np.ndarray
    training: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block from its rows in the output of ``Vocabulary.locate``."""
        table = table.sort_by("shard")
        return cls(
            *unpack_documents(table["numbers"][0].as_py()),
            *unpack_message_numbers(table[1:], 2)[1],
        )


def tokenise(documents: DataFrame) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``, ``training``) into materialized blocks keyed by their first id."""

    def build_blocks(batches):
        for block in split_batches(batches, "text"):
            words, codes, sizes = _dictionary_encode(block["text"])
            is_training = block["training"].to_numpy(zero_copy_only=False)
            hash_order = np.argsort(_hash_words(words), kind="stable")
            tokens = np.argsort(hash_order)[codes]
            frequencies = np.bincount(tokens)
            train_counts = np.bincount(
                tokens[np.repeat(is_training, sizes)], minlength=len(hash_order)
            )
            ranks = np.argsort(_argsort_by_frequency(frequencies))[tokens]
            row = {
                "block": block["doc_id"][0].as_py(),
                "n_tokens": len(tokens),
                "n_words": len(hash_order),
                "documents": pack(
                    block["doc_id"].to_numpy(), is_training, sizes, ranks, frequencies
                ),
                "words": _pack_words(words.take(hash_order), train_counts),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "block long, n_tokens long, n_words long, documents binary, words binary"
    return materialize(documents.mapInArrow(build_blocks, schema), "token-blocks")


def unpack_documents(payload: bytes) -> list[np.ndarray]:
    """Unpack document ids, training flags, sizes and tokens. Tokens are stored as frequency ranks to compress better."""
    *doc_metadata, ranks, frequencies = unpack(payload)
    return [*doc_metadata, _argsort_by_frequency(frequencies)[ranks]]


def unpack_words(payload: bytes) -> tuple[pa.Array, np.ndarray]:
    """Unpack a list of words and their counts."""
    joined, counts = unpack(payload)
    return (
        pc.split_pattern(
            pa.array([joined or None], pa.binary()), BETWEEN_WORDS
        ).flatten(),
        counts,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Training words and their counts, stored as one row per shard in descending frequency order.

    A word's id is ``1 + shard + position * shards``, so frequent words have small ids.
    """

    table: DataFrame
    shards: int

    @classmethod
    def count(cls, token_blocks: DataFrame) -> "Vocabulary":
        """Build the vocabulary by summing word counts across the blocks from ``tokenise``."""

        def combine_counts(messages: pa.Table) -> pa.Table:
            table = _sum_word_counts(messages)
            return build_combined_message(
                messages, [table["n_sum"].to_numpy()], table["word"].combine_chunks()
            )

        def count_shard(messages: pa.Table) -> pa.Table:
            table = _sum_word_counts(messages).filter(pc.field("n_sum") > 0)
            table = table.sort_by([("n_sum", "descending"), ("word", "ascending")])
            counts_without_begin = table.filter(pc.field("word") != BEGIN)[
                "n_sum"
            ].to_numpy()
            payload = _pack_words(
                table["word"].combine_chunks(), table["n_sum"].to_numpy()
            )
            totals = {
                "n_words": [len(counts_without_begin)],
                "n_tokens": [counts_without_begin.sum()],
            }
            return pa.table(
                {"shard": messages["shard"][:1], "payload": [payload], **totals}
            )

        n_shards = compute_shard_count(
            token_blocks,
            token_blocks.agg(F.sum("n_words")).first()[0] or 0,
            _WORDS_PER_SHARD,
        )
        schema = "shard int, payload binary, n_words long, n_tokens long"
        vocab_df = (
            _build_word_requests(token_blocks, n_shards, counted=True)
            .gathered(combine_counts)
            .applyInArrow(count_shard, schema)
        )
        return cls(materialize(vocab_df, "vocabulary"), n_shards)

    def totals(self) -> tuple[int, int]:
        """Return the total and distinct training token counts, including end markers."""
        n_tokens, n_words = self.table.agg(F.sum("n_tokens"), F.sum("n_words")).first()
        return n_tokens or 0, n_words or 0

    def locate(self, token_blocks: DataFrame, n_replicas: int = 1) -> DataFrame:
        """Co-locate each block's documents with the ids and counts of its words; see ``Block.of``."""
        n_shards = self.shards

        def handle_requests(
            shard_payload: bytes | None, requests: pa.Table
        ) -> pa.Table:
            sizes, words = unpack_message_words(requests)
            return build_responses(
                requests,
                sizes,
                _look_up_words(
                    shard_payload, words, requests["shard"][0].as_py(), n_shards
                ),
            )

        documents = token_blocks.select(
            "block", F.lit(_OWN_ROW).alias("shard"), F.col("documents").alias("numbers")
        )
        responses = _build_word_requests(
            token_blocks, n_shards, counted=False
        ).answered(self.table, handle_requests, n_replicas)
        return responses.unionByName(documents, allowMissingColumns=True).repartition(
            "block"
        )

    def entries(self, query_words: Collection[bytes]) -> dict[bytes, tuple[int, int]]:
        """Collect the ids and counts of a small set of words, omitting out-of-vocabulary words."""
        n_shards = self.shards
        words = pa.array(query_words, pa.binary())

        def search_shards(batches):
            for batch in batches:
                for shard, payload in zip(batch["shard"], batch["payload"]):
                    ids, counts = _look_up_words(
                        payload.as_py(), words, shard.as_py(), n_shards
                    )
                    yield pa.record_batch(
                        {"word": words, "id": ids, "n": counts}
                    ).filter(counts > 0)

        matches_df = self.table.select("shard", "payload").mapInArrow(
            search_shards, "word binary, id long, n long"
        )
        return {
            bytes(word): (word_id, count)
            for word, word_id, count in matches_df.collect()
        }


def _dictionary_encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of words and boundary markers, each token's index in it, and the token count per text."""
    split_texts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = split_texts.flatten().view(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    n_words = np.bincount(
        split_texts.value_parent_indices().filter(non_empty), minlength=len(texts)
    )
    encoded = pa.concat_arrays(
        [pa.array([BEGIN, END]), words.filter(non_empty)]
    ).dictionary_encode()
    marker_codes, codes = np.split(encoded.indices.to_numpy(), [2])
    boundaries = np.repeat(sizes_to_offsets(n_words), 2)[1:-1]
    return (
        encoded.dictionary,
        np.insert(codes, boundaries, np.tile(marker_codes, len(texts))),
        n_words + 2,
    )


def _build_word_requests(token_blocks: DataFrame, n_shards: int, counted: bool) -> Mail:
    """Build requests that route each word to its shard, with its per-block training count if ``counted``."""

    def build_requests(batches):
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["words"]):
                words, counts = unpack_words(payload.as_py())
                shard_ids = _hash_words(words) * n_shards >> 32
                yield from questions(
                    block_id, shard_ids, [counts] if counted else [], words
                ).to_batches()

    return Mail.of(
        token_blocks.select("block", "words").mapInArrow(build_requests, MESSAGES),
        token_blocks.count(),
    )


def _sum_word_counts(messages: pa.Table) -> pa.Table:
    """Group the messages by ``word`` and sum the counts into ``n_sum``."""
    (_, words), (_, [counts]) = unpack_message_words(messages), unpack_message_numbers(
        messages, 1
    )
    return (
        pa.table({"word": words, "n": counts})
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, words.to_numpy(zero_copy_only=False)), np.int64)


def _argsort_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    return np.argsort(-frequencies, kind="stable")


def _look_up_words(
    shard_payload: bytes | None, words: pa.Array, shard: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_words, counts = (
        unpack_words(shard_payload)
        if shard_payload
        else (words[:0], np.zeros(0, np.int64))
    )
    positions = (
        pc.index_in(words, shard_words).fill_null(-1).to_numpy().astype(np.int64)
    )
    return (
        np.where(positions < 0, UNKNOWN_TOKEN_ID, 1 + shard + positions * n_shards),
        np.append(counts, 0)[positions],
    )


def _pack_words(words: pa.Array, counts: np.ndarray) -> bytes:
    return pack(
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), BETWEEN_WORDS)[
            0
        ].as_py(),
        counts,
    )
