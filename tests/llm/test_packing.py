import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dayshare.llm.packing import Schedule, assemble_sequences, pack_documents
from tests.llm.samples import documents, prose


def get_token_queues(schedule: Schedule, rng: random.Random) -> list[int]:
    """Return the queue ID of each token in the stream, computed from shuffled batches of documents."""
    doc_spans = []
    for queue, total in enumerate(schedule.totals.tolist()):
        boundaries = sorted({0, total, *rng.choices(range(total + 1), k=6)})
        doc_spans += [
            (queue, start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    rng.shuffle(doc_spans)
    stream = [None] * int(schedule.totals.sum())
    for batch in (doc_spans[::2], doc_spans[1::2]):
        queues, offsets, sizes = np.array(batch, np.int64).reshape(-1, 3).T
        for doc_index, start, length, pos in zip(
            *schedule.pieces(queues, offsets, sizes)
        ):
            assert length > 0 and pos % schedule.window + length <= schedule.window
            assert stream[pos : pos + length] == [None] * length
            stream[pos : pos + length] = [
                (queues[doc_index], offsets[doc_index] + start + i)
                for i in range(length)
            ]
    assert sorted(stream, key=lambda token: token[0]) == sorted(set(stream))
    return [queue for queue, _ in stream]


@pytest.mark.parametrize("grain", [1, 8])
def test_schedule_matches_deficit_round_robin(grain):
    quanta, n_rounds = [8.5, 4.25, 3.125, 0.125], 64
    deficits, expected = [0.0] * 4, []
    for _ in range(n_rounds):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= grain:
                expected += [queue] * grain
                deficits[queue] -= grain
    schedule = Schedule.of(
        (np.array(quanta) * n_rounds).astype(int),
        np.array(quanta),
        window=16,
        grain=grain,
    )
    assert get_token_queues(schedule, random.Random(0)) == expected


@pytest.mark.parametrize("seed", range(150))
def test_random_schedule_assigns_each_token_once_in_order(seed):
    rng = random.Random(seed)
    totals = np.array(
        [
            rng.choice([0, 1, 7, 300, rng.randrange(2000)])
            for _ in range(rng.randint(1, 6))
        ]
    )
    random_weights = np.array([rng.choice([1e-6, 0.1, 1 / 3, 1.0]) for _ in totals])
    weights = (
        random_weights if seed % 2 else np.maximum(totals, 1) / max(totals.sum(), 1)
    )
    get_token_queues(
        Schedule.of(
            totals, weights, rng.choice([1, 10, 64]), rng.choice([1, 1, 5, 100])
        ),
        rng,
    )


def test_chunks_contain_each_token_once_and_fill_sequences(
    docs, texts, tokenizer, library_tokenizer
):
    packed_df = pack_documents(docs, tokenizer, max_queues=2)
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    chunks = packed_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.doc_tokens) == (
            len(tokens_by_sequence[chunk.sequence_id]),
            len(tokens_by_doc[chunk.doc_id]),
        )
        tokens_by_sequence[chunk.sequence_id] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()

    encode = library_tokenizer.encode
    assert tokens_by_doc == {
        doc_id: encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in texts.items()
    }
    assert all(
        len(tokens_by_sequence[sequence_id]) == 1024
        for sequence_id in range(len(tokens_by_sequence) - 1)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9).collect()
    }
    for sequence_id, ids in tokens_by_sequence.items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4").tolist() == ids + [
            9
        ] * (1024 - len(ids))


def test_windows_match_target_shares_until_a_queue_is_exhausted(spark, tokenizer):
    rng = random.Random(1)
    shares = {"hot": 0.3, "a": 0.2501, "b": 0.1}
    docs_df = documents(
        spark, {doc_id: prose(rng, rng.randrange(300)) for doc_id in range(400)}
    )
    chunks = pack_documents(docs_df, tokenizer, window=256, shares=shares).collect()
    token_counts = defaultdict(Counter)
    for chunk in chunks:
        token_counts[chunk.sequence_id][chunk.source] += chunk.length
    n_mixed_windows = (
        max(chunk.sequence_id for chunk in chunks if chunk.source == "a") - 1
    )
    assert n_mixed_windows > 100
    for source, share in shares.items():
        errors = (
            np.array(
                [
                    token_counts[sequence_id][source]
                    for sequence_id in range(n_mixed_windows)
                ]
            )
            - 256 * share
        )
        assert abs(errors).max() < 4 and abs(errors.cumsum()).max() < 5


def test_empty_input_returns_no_chunks(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).count() == 0


def test_documents_without_a_source_column_share_one_queue(spark, tokenizer):
    chunks = pack_documents(
        documents(spark, {0: "x", 1: None}).drop("source"), tokenizer
    ).collect()
    assert sorted((chunk.doc_id, chunk.source, chunk.length) for chunk in chunks) == [
        (0, None, 2),
        (1, None, 1),
    ]


def test_rejects_shares_that_starve_unlisted_sources(spark, tokenizer):
    with pytest.raises(ValueError, match="no room"):
        pack_documents(
            documents(spark, {0: "x", 1: "y"}), tokenizer, shares={"hot": 1.0}
        )
