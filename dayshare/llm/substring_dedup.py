"""Remove word sequences that occur in an earlier document, using one FM-index per shard.

The ``passages`` module partitions the text so that identical sequences are co-located. Each shard
indexes the passages that may recur in a later document, queries the index with those that may
duplicate an earlier one, and returns the spans whose matching statistics reach the threshold.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dayshare.llm.arrays import split_batches, expand_sizes
from dayshare.llm.corpus import select_document_texts
from dayshare.llm.fm_index import FMIndex
from dayshare.llm.passages import (
    RUNS_TYPE,
    Dealer,
    Passage,
    Span,
    maximal_runs,
    get_remaining_segments,
    with_spans,
)

MIN_WORDS = 50
_ANCHOR_WORDS = 6


def remove_duplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation; matching uses the original text.
    Returns ``doc_id``, ``n_words``, ``removed`` (merged word spans, as ``start`` and exclusive ``end``)
    and ``kept`` (the remaining words joined by single spaces). No words are removed from null, empty
    or shorter texts, and repetition within a single document is ignored. Rows are deduplicated by id
    and null ids are dropped.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_document_texts(docs)
    anchor_length = min(_ANCHOR_WORDS, (min_words + 1) // 2)
    partitioner = Dealer(
        min_words, anchor_length, in_words=True, spare_first_document=True
    ).fitted(texts)
    spans = partitioner.search(
        partitioner.deal(texts),
        lambda passages, _: _find_earlier_matches(passages, min_words),
    )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept binary"
    deduplicated = with_spans(texts, spans).mapInArrow(_remove_spans, schema)
    return deduplicated.withColumn("kept", deduplicated.kept.cast("string"))


def _find_earlier_matches(passages: list[Passage], min_words: int) -> Iterator[Span]:
    """Return ``(doc_id, start, end)`` for maximal matches of at least ``min_words`` words with earlier documents."""
    passages.sort(key=lambda passage: passage.doc_id)
    min_doc_ids = {
        passage.anchor_hash: passage.doc_id for passage in reversed(passages)
    }
    max_doc_ids = {passage.anchor_hash: passage.doc_id for passage in passages}
    indexed = {
        passage.content: passage.doc_id
        for passage in reversed(passages)
        if passage.doc_id < max_doc_ids[passage.anchor_hash]
    }
    queries = [
        passage
        for passage in passages
        if passage.doc_id > min_doc_ids[passage.anchor_hash]
    ]
    if not queries:
        return iter(())

    contents, doc_ids, starts, *_ = zip(*queries)
    doc_ids = np.array(doc_ids)
    starts = np.array(starts)
    words = pc.split_pattern(pa.array([*indexed, *contents], pa.large_binary()), b" ")
    encoded, (
        indexed_sizes,
        query_sizes,
    ) = words.flatten().dictionary_encode(), np.split(
        words.value_lengths(), [len(indexed)]
    )
    indexed_symbols, query_symbols = np.split(
        encoded.indices.to_numpy() + 1, [indexed_sizes.sum()]
    )
    index = FMIndex(
        indexed_symbols,
        indexed_sizes,
        np.array(list(indexed.values())),
        len(encoded.dictionary) + 1,
    )
    match_lengths = index.matching_statistics(query_symbols, query_sizes, doc_ids)

    query_ids, offsets = expand_sizes(query_sizes)
    is_maximal = (match_lengths >= min_words) & (
        (offsets == 0) | (np.roll(match_lengths, 1) <= match_lengths)
    )
    match_starts = starts[query_ids[is_maximal]] + offsets[is_maximal]
    return zip(
        doc_ids[query_ids[is_maximal]].tolist(),
        match_starts.tolist(),
        (match_starts + match_lengths[is_maximal]).tolist(),
    )


def _remove_spans(batches):
    for batch in split_batches(batches, "text"):
        removed_spans = list(map(maximal_runs, batch["spans"].to_pylist()))
        n_words = []
        cleaned_texts = []
        for words, spans in zip(
            map(bytes.split, batch["text"].to_pylist()), removed_spans
        ):
            n_words.append(len(words))
            cleaned_texts.append(
                b" ".join(
                    chain(*get_remaining_segments(words, spans)) if spans else words
                )
            )
        columns = [
            batch["doc_id"],
            n_words,
            pa.array(removed_spans, RUNS_TYPE),
            cleaned_texts,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "removed", "kept"])
