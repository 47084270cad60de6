"""Document scoring with an interpolated trigram model stored in sharded Elias-Fano tries.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence token is appended.
Unigrams use add-one smoothing. Higher orders use two-stage smoothing (Zhai and Lafferty, 2002):
a context h seen c(h) times assigns ``trust * c(h, w) / (c(h) + prior)`` directly to each word w,
and the remaining probability mass to the next lower order. No n-grams are pruned.

The model grows with the corpus, so it is never broadcast. Each block of documents sends its
distinct trigrams to the shards of their contexts, and gets three quantised values back for each.
"""

import mmap
import os
import tempfile
from dataclasses import dataclass, replace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm.arrays import (
    mark_run_starts,
    factorize_rows,
    sizes_to_offsets,
    hash_integers,
)
from dayshare.llm.corpus import compute_shard_count, select_document_texts
from dayshare.llm.elias_fano import NgramTrie
from dayshare.llm.messages import (
    MESSAGES,
    Mail,
    build_combined_message,
    unpack_message_numbers,
    questions,
    build_responses,
)
from dayshare.llm.vocabulary import (
    UNKNOWN_TOKEN_ID,
    Block,
    Vocabulary,
    tokenise,
    unpack_documents,
    unpack_words,
)
from dayshare.sources import files
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import materialize, shared_folder

TOKENS_PER_SHARD = 750_000

# A context is hot if it starts at least 1 / MAX_HOT_CONTEXTS of all trigrams, which bounds the number of hot contexts.
MAX_HOT_CONTEXTS = 4096

# 8-bit quantisation codebooks: probabilities in log10 steps of 1/20, and back-off weights in finer steps.
_PROBABILITY_CODEBOOK = np.append(10 ** (-np.arange(255) / 20), 0)
_WEIGHT_CODEBOOK = 10 ** (-np.arange(256) / 200)

# Quantisation steps per decade for unigram counts sent to the tries. The error is well below that of the probabilities.
_SCALE_STEPS = 100

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelLayout:
    """Model parameters and sharding metadata available to every task.

    Trigrams are partitioned by context, so each shard can compute its context counts locally. Trigrams
    of a hot context are spread over all shards instead. ``crowded`` has one column per hot context: its
    two word ids, the first word's count, and the context count.
    """

    train_tokens: int
    distinct_tokens: int
    trust: float
    prior: float
    shards: int
    crowded: np.ndarray

    def ask(self, resolved_block: pa.Table) -> pa.Table:
        """Build shard requests for a block's distinct trigrams, each with its first word's ``scale`` and its count."""
        block = Block.of(resolved_block)
        unique_indices, inverse, shard_ids = self._distinct_trigrams(block)
        words = [
            column[unique_indices] for column in _trigrams(block.tokens, block.sizes)
        ]
        scales = self.scale(block.counts)[words[0]]
        trigrams = map(block.ids.take, words)
        counts = np.bincount(
            inverse[np.repeat(block.training > 0, block.sizes)],
            minlength=len(unique_indices),
        )
        return questions(
            resolved_block["block"][0].as_py(),
            shard_ids,
            [scales, *trigrams, counts],
            smooth=2,
        )

    def scale(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each word's bigram denominator on a log scale, so adjacent word ids mostly share a code."""
        return np.rint(np.log10(counts + self.prior) * _SCALE_STEPS).astype(np.int64)

    def build(
        self, trigrams: np.ndarray, scales: np.ndarray, counts: np.ndarray
    ) -> bytes:
        """Smooth and quantise the counts of a shard's distinct trigrams, and return the serialised trie."""
        # Add each hot context to every shard, using a placeholder trigram that never occurs in training.
        first, second, first_counts, hot_totals = self.crowded
        unknown_ids = np.full_like(first, UNKNOWN_TOKEN_ID)
        placeholders = np.stack(
            [
                first,
                second,
                unknown_ids,
                self.scale(first_counts),
                np.zeros_like(first),
                hot_totals,
            ]
        )
        rows = np.vstack([trigrams, scales, counts, np.zeros_like(counts)]).compress(
            counts > 0, axis=1
        )
        rows = np.hstack([rows, placeholders[:, hot_totals > 0]])
        rows = rows.take(factorize_rows(*rows[:3])[0], axis=1)
        scales, counts, known_totals = rows[3:]

        is_context_start = mark_run_starts(*rows[:2])
        context_indices = np.cumsum(is_context_start) - 1
        totals = np.maximum(
            np.bincount(context_indices, counts), known_totals[is_context_start]
        )
        bigram = self.trust * totals / 10 ** (scales[is_context_start] / _SCALE_STEPS)
        backoff = 1 - self.trust * totals / (totals + self.prior)
        trigram = self.trust * counts / (totals[context_indices] + self.prior)
        # Append a default value to each array, so the index -1 of a missing node selects it.
        values = np.append(bigram, 0), np.append(backoff, 1), np.append(trigram, 0)
        return NgramTrie.image(
            rows[:3],
            list(
                map(
                    _quantise,
                    values,
                    (_PROBABILITY_CODEBOOK, _WEIGHT_CODEBOOK, _PROBABILITY_CODEBOOK),
                )
            ),
        )

    def score(self, resolved_block: pa.Table, responses: pa.Table) -> pa.Table:
        """Interpolate the n-gram orders at every token of a block, and sum the log probabilities by document."""
        block = Block.of(resolved_block)
        _, inverse, _ = self._distinct_trigrams(block)
        bigram, backoff, trigram = (
            unpack_message_numbers(responses.sort_by("shard"), 3)[1]
            .astype(np.uint8)
            .take(inverse, axis=1)
        )

        # Trigram i is centred on token i. It predicts token i + 1, as does the context bigram of trigram i + 1.
        counts = block.counts[block.tokens]
        unigram_probs = (counts[1:] + 1) / (
            self.train_tokens + self.distinct_tokens + 1
        )
        bigram_probs = (
            _PROBABILITY_CODEBOOK[bigram[1:]]
            + (1 - self.trust * counts[:-1] / (counts[:-1] + self.prior))
            * unigram_probs
        )
        trigram_probs = (
            _PROBABILITY_CODEBOOK[trigram[:-1]]
            + _WEIGHT_CODEBOOK[backoff[:-1]] * bigram_probs
        )
        starts = sizes_to_offsets(block.sizes)[:-1]

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            values[starts[1:] - 1] = 0
            return np.add.reduceat(values, starts)

        sums = map(
            sum_by_document,
            [
                (counts[1:] > 0).astype(np.int64),
                np.log10(unigram_probs),
                np.log10(trigram_probs.clip(max=1)),
            ],
        )
        column_names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        return pa.table([block.doc_ids, block.sizes - 1, *sums], column_names)

    def _distinct_trigrams(self, block: Block) -> tuple:
        """Deduplicate a block's trigrams and sort them by shard and word ids.

        Return one token position per distinct trigram, each token's trigram index, and each trigram's shard.
        """
        word_ids, ranks = np.unique(block.ids, return_inverse=True)
        first, second, third = _trigrams(
            ranks.astype(np.int32)[block.tokens], block.sizes
        )
        unique_indices, inverse = factorize_rows(first, second, third)
        hashes = _hash_contexts(
            word_ids.take(first[unique_indices]), word_ids.take(second[unique_indices])
        )
        is_hot = pc.is_in(hashes, pa.array(_hash_contexts(*self.crowded[:2]))).to_numpy(
            zero_copy_only=False
        )
        hashes[is_hot] += hash_integers(word_ids.take(third[unique_indices[is_hot]]))
        shard_ids = ((hashes >> 32) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty_like(unique_indices)
        inverse_order[order] = np.arange(len(order))
        return unique_indices[order], inverse_order[inverse], shard_ids[order]


@dataclass(frozen=True)
class LanguageModel:
    """A trained trigram model and its vocabulary. ``tries`` has one row per shard with its serialised trie."""

    layout: ModelLayout
    vocabulary: Vocabulary
    tries: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        path = files.literal(path)
        metadata = spark.read.parquet(f"{path}/layout").first().asDict()
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/vocabulary"), metadata.pop("word_shards")
        )
        layout = replace(
            ModelLayout(**metadata), crowded=np.array(metadata["crowded"], np.int64)
        )
        return cls(layout, vocabulary, spark.read.parquet(f"{path}/tries"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        self.tries.write.parquet(f"{path}/tries")
        metadata = vars(self.layout) | {
            "crowded": self.layout.crowded.tolist(),
            "word_shards": self.vocabulary.shards,
        }
        schema = (
            "train_tokens long, distinct_tokens long, trust double, prior double, shards long, "
            "crowded array<array<long>>, word_shards long"
        )
        create_small_dataframe(
            self.tries.sparkSession, [metadata], schema
        ).write.parquet(f"{path}/layout")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, with the same output schema and rules as ``train_and_score``."""
        token_blocks = tokenise(
            select_document_texts(docs).withColumn("training", F.lit(False))
        )
        replicas = (
            _count_tokens(token_blocks) // (self.layout.shards * TOKENS_PER_SHARD) + 1
        )
        resolved_blocks = self.vocabulary.locate(token_blocks, replicas)
        requests = Mail.of(
            _build_trigram_requests(self.layout, resolved_blocks), token_blocks.count()
        )
        return _score_blocks(
            self.layout, resolved_blocks, self.answers(requests, replicas)
        )

    def answers(self, requests: Mail, replicas: int = 1) -> DataFrame:
        """Look up the requested trigrams in the tries, using at least ``replicas`` tasks per shard."""
        layout = self.layout
        shared_dir = _get_local_shared_dir(self.tries.sparkSession)

        def look_up_trigrams(trie_bytes: bytes | None, messages: pa.Table) -> pa.Table:
            shard_requests = _ShardRequests(messages)
            return shard_requests.answer(
                trie_bytes or layout.build(*shard_requests.counted()), shared_dir
            )

        return requests.answered(self.tries, look_up_trigrams, replicas)


def train_and_score(
    docs: DataFrame, training: Column, trust: float = 0.5, prior: float = 50.0
) -> tuple[DataFrame, LanguageModel]:
    """Train on the documents whose ``doc_id`` satisfies ``training``, and score all documents in the same pass.

    The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (unigram log10 probability) and ``score`` (full-model log10 probability). A null, empty or blank text has
    only the end-of-sequence token. Without training text, every token is unknown and has probability one.
    Duplicate ids count once and null ids are dropped. Using the returned model may recompute its tries.
    """
    if not 0 < trust <= 0.9 or prior <= 0:
        raise ValueError(
            "trust must be above 0 and at most 0.9, and prior must be positive"
        )
    token_blocks = tokenise(
        select_document_texts(docs).withColumn(
            "training", F.coalesce(training, F.lit(False))
        )
    )
    vocabulary = Vocabulary.count(token_blocks)
    n_tokens = _count_tokens(token_blocks)
    hot_contexts = _find_hot_contexts(token_blocks, vocabulary, n_tokens)
    layout = ModelLayout(
        *vocabulary.totals(),
        trust,
        prior,
        compute_shard_count(docs, n_tokens, TOKENS_PER_SHARD),
        hot_contexts,
    )
    shared_dir = _get_local_shared_dir(docs.sparkSession)

    def combine_requests(messages: pa.Table) -> pa.Table:
        trigrams, scales, counts = _ShardRequests(messages).counted()
        return build_combined_message(messages, [scales, *trigrams, counts], smooth=2)

    def build_trie(messages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "payload": [layout.build(*_ShardRequests(messages).counted())],
            }
        )

    def build_trie_and_respond(messages: pa.Table) -> pa.Table:
        shard_requests = _ShardRequests(messages)
        return shard_requests.answer(
            layout.build(*shard_requests.counted()), shared_dir
        )

    resolved_blocks = vocabulary.locate(token_blocks)
    requests = Mail.of(
        _build_trigram_requests(layout, resolved_blocks), token_blocks.count()
    )
    requests_by_shard = requests.gathered(combine_requests)
    model = LanguageModel(
        layout,
        vocabulary,
        requests_by_shard.applyInArrow(build_trie, "shard int, payload binary"),
    )
    if requests.busy is None:
        # The task that builds a trie already has all of its requests, so it can respond without another shuffle.
        return (
            _score_blocks(
                layout,
                resolved_blocks,
                requests_by_shard.applyInArrow(build_trie_and_respond, MESSAGES),
            ),
            model,
        )
    model = replace(model, tries=materialize(model.tries, "tries"))
    return _score_blocks(layout, resolved_blocks, model.answers(requests)), model


class _ShardRequests:
    """The lookup requests sent to one shard, deduplicated by trigram."""

    def __init__(self, table: pa.Table):
        self._table, (self._sizes, rows) = table, unpack_message_numbers(
            table, 5, smooth=2
        )
        scales = rows[0]
        trigrams = rows[1:4]
        counts = rows[4]
        unique_indices, self._number = factorize_rows(*trigrams)
        self._trigrams = trigrams.take(unique_indices, axis=1)
        self._scales = scales[unique_indices]
        self._counts = np.bincount(self._number, counts).astype(np.int64)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._trigrams, self._scales, self._counts

    def answer(self, trie_bytes: bytes, shared_dir: str | None) -> pa.Table:
        trie = NgramTrie(_memory_map_image(trie_bytes, shared_dir))
        _, context_nodes, leaf_nodes = trie.find(self._trigrams)
        codes = [
            values[nodes][self._number]
            for values, nodes in zip(
                trie.values, (context_nodes, context_nodes, leaf_nodes)
            )
        ]
        return build_responses(self._table, self._sizes, codes)


def _build_trigram_requests(
    layout: ModelLayout, resolved_blocks: DataFrame
) -> DataFrame:
    return resolved_blocks.groupBy("block").applyInArrow(
        lambda block: layout.ask(block), MESSAGES
    )


def _score_blocks(
    layout: ModelLayout, resolved_blocks: DataFrame, responses: DataFrame
) -> DataFrame:
    cogrouped = resolved_blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: layout.score(block, block_responses),
        _SCORE_SCHEMA,
    )


def _find_hot_contexts(
    token_blocks: DataFrame, vocabulary: Vocabulary, n_tokens: int
) -> np.ndarray:
    """Find hot contexts among those frequent within a block, then compute their exact training counts."""

    def iter_block_contexts(batches):
        for batch in batches:
            for packed_documents, packed_words in zip(
                batch["documents"], batch["words"]
            ):
                _, training, sizes, tokens = unpack_documents(packed_documents.as_py())
                words, _ = unpack_words(packed_words.as_py())
                yield words, _previous_tokens(tokens, sizes) << 32 | tokens, np.repeat(
                    training > 0, sizes
                )

    def find_candidates(batches):
        for words, keys, _ in iter_block_contexts(batches):
            unique_keys, counts = np.unique(keys, return_counts=True)
            is_frequent = counts * MAX_HOT_CONTEXTS >= len(keys)
            first, second = map(
                words.take, np.divmod(unique_keys[is_frequent], 1 << 32)
            )
            yield pa.record_batch(
                {"first": first, "second": second, "n": counts[is_frequent]}
            )

    def count_training_occurrences(batches):
        totals = np.zeros(len(pairs), np.int64)
        for words, keys, training in iter_block_contexts(batches):
            first, second = (
                pc.index_in(column, words).fill_null(len(words)).to_numpy()
                for column in pairs.columns[:2]
            )
            hot_keys = first.astype(np.int64) << 32 | second
            keys = np.sort(keys[training])
            totals += np.searchsorted(keys, hot_keys, side="right") - np.searchsorted(
                keys, hot_keys
            )
        yield pa.record_batch({"pair": np.arange(len(pairs)), "n": totals})

    candidates = token_blocks.mapInArrow(
        find_candidates, "first binary, second binary, n long"
    ).groupBy("first", "second")
    pairs = (
        candidates.agg(F.sum("n").alias("n"))
        .filter(F.col("n") * MAX_HOT_CONTEXTS >= n_tokens)
        .toArrow()
    )
    totals = dict(
        token_blocks.mapInArrow(count_training_occurrences, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .collect()
    )
    pair_rows = pairs.to_pylist()
    entries = vocabulary.entries(
        {pair[name] for pair in pair_rows for name in ("first", "second")}
    )
    hot_contexts = set()
    for pair_index, pair in enumerate(pair_rows):
        (first, first_count), (second, _) = (
            entries.get(pair[name], (UNKNOWN_TOKEN_ID, 0))
            for name in ("first", "second")
        )
        hot_contexts.add((first, second, first_count, totals[pair_index]))
    return np.array(sorted(hot_contexts), np.int64).reshape(-1, 4).T


def _trigrams(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _previous_tokens(tokens, sizes), tokens, np.roll(tokens, -1)


def _previous_tokens(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each token's predecessor. A start-of-sequence token is its own predecessor."""
    previous = np.roll(tokens, 1)
    starts = sizes_to_offsets(sizes)[:-1]
    previous[starts] = tokens[starts]
    return previous


def _hash_contexts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return hash_integers(hash_integers(first) + second.astype(np.uint64))


def _quantise(values: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Map each value to its nearest code on a log scale, and zero to the last code.

    The codebook must decrease geometrically from one.
    """
    steps = np.log(np.maximum(values, codebook[-2])) / np.log(codebook[1])
    return np.where(values > 0, np.rint(steps), len(codebook) - 1).astype(np.uint8)


def _count_tokens(token_blocks: DataFrame) -> int:
    return token_blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _get_local_shared_dir(spark: SparkSession) -> str | None:
    """Return the shared directory as a local path, or None if its storage cannot be memory-mapped."""
    location = urlparse(shared_folder(spark))
    return location.path if location.scheme in ("", "file") else None


def _memory_map_image(trie_bytes: bytes, shared_dir: str | None) -> mmap.mmap:
    """Memory-map a serialised trie from a temporary file in ``shared_dir``, so that it can be paged out.

    Fall back to an anonymous mapping if the directory is unavailable.
    """
    if shared_dir is None or not os.path.isdir(shared_dir):
        mapping = mmap.mmap(-1, len(trie_bytes))
        mapping.write(trie_bytes)
        return mapping
    with tempfile.TemporaryFile(dir=shared_dir) as file:
        file.write(trie_bytes)
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
