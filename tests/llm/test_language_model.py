import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dayshare.llm import messages
from dayshare.llm.elias_fano import NOT_FOUND, EliasFano, NgramTrie
from dayshare.llm.language_model import LanguageModel, train_and_score
from dayshare.llm.messages import (
    unpack_message_numbers,
    questions,
    unpack_message_words,
)
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents


class ReferenceModel:
    """A Counter-based trigram model with the same smoothing and quantization as ``LanguageModel``."""

    def __init__(
        self, texts: list[str], ngram_weight: float = 0.5, prior: float = 50.0
    ):
        self.trust = ngram_weight
        self.prior = prior
        self.counts = Counter()
        for u, v, w in (trigram for text in texts for trigram in self.trigrams(text)):
            self.counts.update([w, (v, w), (u, v, w), (v, ...), (u, v, ...)])
        unigram_counts = [
            count for key, count in self.counts.items() if isinstance(key, str)
        ]
        self.n_tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1

    @staticmethod
    def trigrams(text: str) -> list[tuple]:
        tokens = [
            "the start",
            "the start",
            *brute_force.words(text, lower=True),
            "the end",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def own(self, *ngram) -> float:
        return (
            self.trust
            * self.counts[ngram]
            / (self.counts[*ngram[:-1], ...] + self.prior)
        )

    def probability(self, u: str, v: str, w: str) -> float:
        def quantize(value: float, steps: int) -> float:
            return value and 10 ** (round(math.log10(value) * steps) / steps)

        bigram_term = (
            self.trust
            * self.counts[v, w]
            / quantize(self.counts[v, ...] + self.prior, 100)
        )
        bigram_prob = (
            quantize(bigram_term, 20)
            + (1 - self.own(v, ...)) * (self.counts[w] + 1) / self.total
        )
        return (
            quantize(self.own(u, v, w), 20)
            + quantize(1 - self.own(u, v, ...), 200) * bigram_prob
        )

    def scores(self, text: str) -> tuple:
        counts = [self.counts[w] for _, _, w in self.trigrams(text)]
        unigram_score = sum(math.log10((count + 1) / self.total) for count in counts)
        trigram_score = sum(
            math.log10(self.probability(*trigram)) for trigram in self.trigrams(text)
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            unigram_score,
            trigram_score,
        )


def assert_scores_match(
    scores_df, texts: dict[int, str], reference: ReferenceModel
) -> None:
    rows = collect_by_id(scores_df)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row[1:] == pytest.approx(reference.scores(texts[doc_id]), rel=1e-9)


def test_scores_match_reference_and_reloaded_model_scores_new_text(
    spark, docs, texts, tmp_path
):
    reference = ReferenceModel([text for doc_id, text in texts.items() if doc_id % 5])
    scores_df, model = train_and_score(docs, F.col("doc_id") % 5 != 0)
    assert model.layout.train_tokens == reference.n_tokens and model.layout.crowded.size
    assert_scores_match(scores_df, texts, reference)

    model.save(str(tmp_path / "model"))
    new_texts = {
        doc_id: f"unheard {text[:300]} an be"
        for doc_id, text in list(texts.items())[:30]
    }
    assert_scores_match(
        LanguageModel.load(spark, str(tmp_path / "model")).score(
            documents(spark, new_texts)
        ),
        new_texts,
        reference,
    )


def test_splitting_hot_shards_preserves_scores(docs, texts, monkeypatch):
    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 2)
    scores_df, model = train_and_score(docs, F.col("doc_id") % 5 != 0)
    assert all("/tries-" in path for path in model.tries.inputFiles())
    assert_scores_match(
        scores_df,
        texts,
        ReferenceModel([text for doc_id, text in texts.items() if doc_id % 5]),
    )


def test_conditional_probabilities_sum_to_one(texts):
    reference = ReferenceModel([text[:2000] for text in texts.values()])
    vocab = [key for key in reference.counts if isinstance(key, str)]
    for context in [
        ("the start", "the start"),
        ("ab", "ab"),
        ("an", "be"),
        ("unheard", "an"),
        ("an", "unheard"),
    ]:
        assert sum(
            reference.probability(*context, word) for word in [*vocab, "unheard"]
        ) == pytest.approx(1, abs=0.05)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [" ".join(f"w{rng.randrange(60)}" for _ in range(6)) for _ in range(20)]
    texts = {doc_id: " ".join(rng.choices(phrases, k=20)) for doc_id in range(101)}
    texts[101] = " ".join(rng.sample(texts[100].split(), 120))
    rows = collect_by_id(
        train_and_score(documents(spark, texts), F.col("doc_id") < 100)[0]
    )
    assert rows[101].score < rows[101].base_score == pytest.approx(rows[100].base_score)
    assert rows[100].score > 0.6 * rows[100].base_score


def test_whitespace_splitting_and_lowercasing_are_ascii_only(spark):
    texts = {
        1: " \tA\vb\fÉ\r\n",
        2: "",
        3: " \n ",
        4: "a\x1cb a\x85b a\xa0b a\0b é B",
        5: "a",
    }
    assert_scores_match(
        train_and_score(documents(spark, texts), F.lit(True))[0],
        texts,
        ReferenceModel(list(texts.values())),
    )


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    texts = {1: "a b", 2: ""}
    assert_scores_match(
        train_and_score(documents(spark, texts), F.lit(None).cast("boolean"))[0],
        texts,
        ReferenceModel([]),
    )
    assert train_and_score(no_docs, F.lit(True))[0].count() == 0


@pytest.mark.parametrize(
    ("size", "largest"), [(1, 0), (1, 10**17), (500, 40), (500, 10**4), (3000, 10**15)]
)
def test_elias_fano_round_trips_and_finds_successors(size, largest):
    rng = np.random.default_rng(size)
    values = np.sort((rng.random(size) ** 4 * largest).astype(np.int64))
    arrays = EliasFano.encode(values)
    sequence = EliasFano(*arrays)
    targets = np.concatenate(
        [values, values + 1, rng.integers(0, 2 * largest + 2, 500)]
    )
    indexes, is_match = sequence.successor(targets)
    assert sequence[np.arange(size)].tolist() == values.tolist()
    assert indexes.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()
    assert (
        8 * sum(map(len, arrays))
        <= size * (6 + math.log2(max(largest / size, 1))) + 700
    )


@pytest.mark.parametrize("n_asked", [0, 3000, 40_000])
def test_trie_finds_exactly_the_stored_prefixes(n_asked):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.integers(0, 12, (3, 150)) ** 3, axis=1)
    queries = rng.integers(0, 14, (3, n_asked)) ** 3
    for order, nodes in enumerate(
        NgramTrie(NgramTrie.image(ngrams, [])).find(queries), 1
    ):
        node_by_prefix = {
            prefix: node
            for node, prefix in enumerate(
                sorted(set(map(tuple, ngrams[:order].T.tolist())))
            )
        }
        assert nodes.tolist() == [
            node_by_prefix.get(tuple(prefix), NOT_FOUND)
            for prefix in queries[:order].T.tolist()
        ]


def test_compressed_and_uncompressed_messages_unpack_together():
    rng = np.random.default_rng(0)
    shard_ids = np.sort(rng.integers(0, 4, 1005))
    numbers = rng.integers(0, 2**40, (3, 1005))
    words = pa.array([f"w{i}".encode() for i in range(1005)])
    batches = [
        questions(7, shard_ids[span], numbers[:, span], words[span], 2)
        for span in (slice(5), slice(5, None))
    ]
    combined = pa.concat_tables(batches)
    assert combined["compressed"].to_pylist() == [False] + [True] * 4
    assert (
        np.array_equal(unpack_message_numbers(combined, 3, smooth=2)[1], numbers)
        and unpack_message_words(combined)[1] == words
    )
