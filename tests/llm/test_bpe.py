import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayshare.llm import bpe
from dayshare.llm.arrays import flatten
from dayshare.llm.automaton import START, TokenAutomaton
from tests.llm.samples import collect_by_id

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    "\x1c",
    " ",
    "'",
    "'s",
    "'re",
    "'ll",
    "'L",
    "d",
    "ve",
    "a",
]
EDGE_CASE_FRAGMENTS += [
    "7",
    "²",
    "é",
    "é",
    "中",
    "😀",
    "!",
    "\0",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
    "....",
]


def encode_texts(tokenizer: bpe.Tokenizer, texts: list[str]) -> list[list[int]]:
    encoded = tokenizer.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert tokenizer.decode(encoded).to_pylist() == texts
    return [np.frombuffer(ids, bpe.TOKEN_DTYPE).tolist() for ids in encoded.to_pylist()]


def encode_with_library(library_tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def apply_merges_in_order(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        while merge in (pairs := list(pairwise(tokens))):
            i = pairs.index(merge)
            tokens[i : i + 2] = [b"".join(merge)]
    return tokens


def test_document_encoding_matches_library_and_round_trips(
    docs, texts, tokenizer, library_tokenizer
):
    rows = collect_by_id(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts
    ids = [np.frombuffer(rows[doc_id].ids, "<u4").tolist() for doc_id in texts]
    assert ids == encode_with_library(library_tokenizer, list(texts.values()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=8,
    )
)
def test_encode_matches_library_on_edge_cases(tokenizer, library_tokenizer, batch):
    assert encode_texts(tokenizer, batch) == encode_with_library(
        library_tokenizer, batch
    )


def test_encode_matches_library_on_fragment_combinations_and_long_words(
    tokenizer, library_tokenizer
):
    rng = random.Random(0)
    batch = list(map("".join, product(EDGE_CASE_FRAGMENTS, repeat=3)))
    batch += [
        "a" * 20_001,
        " " * 3000 + "x",
        "=" * 257,
        "".join(rng.choices("etaoinshr", k=30_000)),
    ]
    batch += [
        f"a{chr(codepoint)}1{chr(codepoint)}'s"
        for codepoint in range(0, 0x110000, 61)
        if not 0xD800 <= codepoint < 0xE000
    ]
    assert encode_texts(tokenizer, batch) == encode_with_library(
        library_tokenizer, batch
    )


def test_decode_matches_library_on_arbitrary_ids(tokenizer, library_tokenizer):
    rng = random.Random(1)
    batch = [
        rng.choices([*range(400), 50_256, 50_257, 2**32 - 1], k=size)
        for size in range(200)
    ]
    decoded = tokenizer.decode(
        pa.array([np.array(ids, bpe.TOKEN_DTYPE).tobytes() for ids in batch] + [None])
    )
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in batch
    ] + [""]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    symbols = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(symbols, k=2)
        if left + right not in symbols and len(left + right) < 7:
            merges.append((left, right))
            symbols.append(left + right)
    vocab = {
        symbol: token_id
        for token_id, symbol in enumerate(
            [bytes([byte]) for byte in range(256)] + symbols[2:]
        )
    }
    automaton = TokenAutomaton.compile(vocab, merges)

    words = [bytes(rng.choices(b"ab", k=size)) for size in [*range(30), 300]]
    tokens, offsets = automaton.encode(*flatten(pa.array(words)))
    for word, (start, end) in zip(words, pairwise(offsets)):
        word_tokens = tokens[start:end]
        assert word_tokens.tolist() == [
            vocab[symbol] for symbol in apply_merges_in_order(word, merges)
        ]
        assert automaton.has_arc(
            np.append(START, automaton.targets[word_tokens])[:-1], word_tokens
        ).all()


def test_load_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert bpe.decode(bpe.encode(no_docs, tokenizer), tokenizer).count() == 0
