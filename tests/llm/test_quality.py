import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from dayshare.llm.crf import ChainField
from dayshare.llm.quality import drop_low_quality, score_quality, train_quality_model
from dayshare.sources.tables import create_small_dataframe
from tests.llm.samples import collect_by_id, documents, prose


def junk(chance: random.Random, n_words: int) -> str:
    """Generate synthetic low-quality text with uppercase words and noisy separators."""
    return (
        prose(chance, n_words)
        .upper()
        .replace(" ", chance.choice(["!! ", " | ", "### "]))
    )


def make_labels_df(spark, pairs):
    records = [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs]
    return create_small_dataframe(spark, records, "doc_id long, quality int")


def labelling_probabilities(
    crf: ChainField, features: np.ndarray
) -> dict[tuple, float]:
    def compute_potential(labels: tuple) -> float:
        return math.exp(
            labels @ features @ crf.weights
            + sum(crf.transitions[pair] for pair in pairwise(labels))
        )

    potentials = {
        labels: compute_potential(labels)
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: value / sum(potentials.values()) for labels, value in potentials.items()
    }


@pytest.fixture(scope="module")
def model(spark) -> ChainField:
    rng = random.Random(0)
    texts = {
        doc_id: (prose if doc_id % 4 else junk)(rng, rng.randint(5, 150))
        for doc_id in range(200)
    }
    dirty_labels = [(1, 0), (2, None), (None, 1), (5, 1), (999, 0), (200, 1)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts] + dirty_labels
    )
    return train_quality_model(
        documents(spark, texts | {200: None}),
        labels_df,
        max_documents=180,
        max_lines=600,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    expected = []
    for chain in np.split(features, [1, 7]):
        expected += list(
            sum(
                np.array(labels) * p
                for labels, p in labelling_probabilities(crf, chain).items()
            )
        )
    assert crf.marginals(features, np.array([1, 0, 6, 3, 0])) == pytest.approx(expected)


def test_fit_maximizes_regularized_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(40, 2))
    labels = rng.integers(0, 2, 40)

    def objective(parameters: np.ndarray) -> float:
        crf = ChainField(parameters[:2], parameters[2:].reshape(2, 2))
        chains = zip(np.split(features, 8), np.split(labels, 8))
        log_likelihood = sum(
            math.log(labelling_probabilities(crf, chain)[tuple(y_true)])
            for chain, y_true in chains
        )
        return log_likelihood - parameters @ parameters / 2

    crf = ChainField.fit(features, labels, np.full(8, 5), penalty=1.0)
    fitted = np.concatenate([crf.weights, crf.transitions.ravel()])
    assert all(
        objective(fitted + delta) < objective(fitted)
        for delta in np.vstack([np.eye(6), -np.eye(6)]) / 100
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(9)
    text = f"{prose(rng, 75)}\n\n{junk(rng, 50)}\n{prose(rng, 50)}"
    [row] = score_quality(documents(spark, {1: text}), model).collect()
    assert [probability > 0.5 for probability in row.line_scores] == [True] * 3 + [
        False
    ] * 2 + [True] * 2
    lengths = [len(line.encode()) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_edge_case_documents_are_scored_and_filtered_by_threshold(docs, texts, model):
    rows = collect_by_id(score_quality(docs, model))
    assert rows.keys() == texts.keys()
    assert all(
        0 < row.score <= 1 if texts[doc_id].strip() else row.score == 0
        for doc_id, row in rows.items()
    )
    assert collect_by_id(drop_low_quality(docs, model)).keys() == {
        doc_id for doc_id, row in rows.items() if row.score >= 0.7
    }


def test_empty_training_set_gives_neutral_score(spark, no_docs):
    model = train_quality_model(no_docs, make_labels_df(spark, [(1, 1)]))
    assert score_quality(no_docs, model).count() == 0
    assert (
        score_quality(documents(spark, {1: "Some text.\nMore."}), model).first().score
        == 0.5
    )
