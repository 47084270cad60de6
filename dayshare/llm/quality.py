"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own features and those of the previous and next lines. A document's
score is the mean probability that its lines are good, weighted by line length.
"""

import logging
import string
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dayshare.llm.arrays import split_batches, expand_sizes, sizes_to_offsets
from dayshare.llm.corpus import (
    semi_join,
    deduplicate_by_key,
    select_document_texts,
    to_utf8_bytes,
)
from dayshare.llm.crf import ChainField
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import materialize

logger = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7

# Character classes whose proportions are used as line features: uppercase, digits, prose punctuation, other symbols.
_PROSE_PUNCTUATION = ".,;:'\"-()?"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    set(string.punctuation) - set(_PROSE_PUNCTUATION),
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)
_N_LINE_FEATURES = len(_CHAR_CLASSES) + 7

_TRAINING_CHAIN_LENGTH = 64
_BLOCK_BYTES = 1 << 19


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
) -> ChainField:
    """Fit the CRF to documents whose ``labels`` (``doc_id``, ``quality``) are 0 or 1.

    Whole documents are sampled in id hash order, up to ``max_documents`` documents and
    ``max_lines`` lines. Null or conflicting labels and documents without lines are ignored.
    Lines inherit their document's label. Documents are concatenated in that pseudorandom order
    so the CRF also sees transitions between good and bad text. If there is no training data,
    the model assigns every line a probability of 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    ).filter("label = highest")
    candidates = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id"), "doc_id")
    label_by_id = {
        row.doc_id: int(row.label) for row in candidates.limit(max_documents).collect()
    }
    rows = _collect_sample_features(docs, list(label_by_id), max_lines)
    if not rows:
        logger.warning(
            "no labelled text to learn from: all lines get the probability 0.5"
        )
        return ChainField(
            np.zeros(
                _build_feature_matrix(
                    np.zeros((0, _N_LINE_FEATURES)), np.zeros(0, int)
                ).shape[1]
            ),
            np.zeros((2, 2)),
        )

    features = np.frombuffer(b"".join(row.shapes for row in rows), np.float32).reshape(
        -1, _N_LINE_FEATURES
    )
    line_labels = np.repeat(
        [label_by_id[row.doc_id] for row in rows], [row.n_lines for row in rows]
    )
    chain_lengths = np.bincount(np.arange(len(features)) // _TRAINING_CHAIN_LENGTH)
    return ChainField.fit(
        _build_feature_matrix(features, chain_lengths),
        line_labels,
        chain_lengths,
        penalty,
    )


def score_quality(docs: DataFrame, model: ChainField) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``line_scores``, the probability that each line is good.

    Blank lines are skipped. Null, empty or blank text has no lines and scores 0.
    Document ids are deduplicated and null ids are dropped.
    """
    return (
        select_document_texts(docs)
        .select("doc_id", _build_quality_column(model).alias("quality"))
        .select("doc_id", "quality.*")
    )


def drop_low_quality(
    docs: DataFrame, model: ChainField, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep documents whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return deduplicate_by_key(docs).filter(
        _build_quality_column(model).score >= threshold
    )


def _build_quality_column(model: ChainField) -> Column:
    def score_block(texts: list[bytes]) -> pa.Array:
        features, lengths, n_lines = _extract_text_features(texts)
        p_good = model.marginals(_build_feature_matrix(features, n_lines), n_lines)
        doc_idx = expand_sizes(n_lines)[0]
        score = np.bincount(doc_idx, p_good * lengths, len(texts)) / np.bincount(
            doc_idx, lengths, len(texts)
        ).clip(1)
        line_scores = pa.ListArray.from_arrays(sizes_to_offsets(n_lines), p_good)
        return pa.StructArray.from_arrays(
            [pa.array(score), line_scores], ["score", "line_scores"]
        )

    @F.arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = split_batches([pa.record_batch({"text": texts})], "text", _BLOCK_BYTES)
        return pa.concat_arrays(
            [score_block(block["text"].to_pylist()) for block in blocks]
        )

    return score_texts(to_utf8_bytes("text"))


def _collect_sample_features(
    docs: DataFrame, doc_ids: list[int], max_lines: int
) -> list[Row]:
    """Collect line features in ``doc_ids`` order, skipping documents that exceed the remaining ``max_lines`` budget."""

    def filter_by_ids(df: DataFrame, ids: list[int]) -> DataFrame:
        return semi_join(
            df,
            create_small_dataframe(
                docs.sparkSession, [{"doc_id": id_} for id_ in ids], "doc_id long"
            ),
        )

    sample = select_document_texts(filter_by_ids(docs, doc_ids))
    features = materialize(
        sample.mapInArrow(
            _extract_batch_features, "doc_id long, n_lines long, shapes binary"
        ),
        "line-shapes",
    )
    n_lines = dict(features.select("doc_id", "n_lines").collect())
    selected_ids = []
    for doc_id in doc_ids:
        if 0 < n_lines[doc_id] <= max_lines:
            selected_ids.append(doc_id)
            max_lines -= n_lines[doc_id]
    rows_by_id = {
        row.doc_id: row for row in filter_by_ids(features, selected_ids).collect()
    }
    return [rows_by_id[doc_id] for doc_id in selected_ids]


def _extract_batch_features(batches):
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        features, _, n_lines = _extract_text_features(block["text"].to_pylist())
        packed = [
            part.tobytes() for part in np.split(features, np.cumsum(n_lines)[:-1])
        ]
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_lines": n_lines, "shapes": packed}
        )


def _extract_text_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of every non-blank line, and the number of non-blank lines per text."""
    features, lengths, n_lines = [], [], []
    for text in texts:
        lines = list(filter(None, map(bytes.strip, text.splitlines())))
        seen = set()
        for line in lines:
            features.append(_extract_line_features(line, repeated=line in seen))
            seen.add(line)
        lengths += map(len, lines)
        n_lines.append(len(lines))
    return (
        np.array(features, np.float32).reshape(-1, _N_LINE_FEATURES),
        np.array(lengths, float),
        np.array(n_lines, np.int64),
    )


def _extract_line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """Compute language-independent features for a line, each in the range [0, 1]."""
    words = line.split()
    char_classes = line.translate(_BYTE_TO_CHAR_CLASS)
    return (
        *(
            char_classes.count(char_class) / len(line)
            for char_class in range(1, len(_CHAR_CLASSES) + 1)
        ),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(words) / len(line),
        len(words) / (len(words) + 20),
        line[:1].islower(),
        not line.endswith((b".", b"?", b"!", b'"')),
        repeated,
    )


def _build_feature_matrix(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Concatenate a bias term, each line's features and their square roots, and its two neighbours' features.

    At either end of a chain, the line's own features replace those of the missing neighbour.
    """
    chain_idx, position = expand_sizes(chain_lengths)
    line_idx = np.arange(len(features))
    prev_features = features[line_idx - (position > 0)]
    next_features = features[line_idx + (position < chain_lengths[chain_idx] - 1)]
    # Scaled-up features are regularised less, so a line's own features carry more weight than its neighbours'.
    return np.hstack(
        [
            np.ones((len(features), 1)),
            4 * features,
            4 * np.sqrt(features),
            prev_features,
            next_features,
        ]
    )
