"""Byte-level BPE encoding and decoding using a tokenization automaton.

Token ids are stored as one binary value per document: little-endian unsigned 32-bit integers,
the format that training jobs memory-map.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.llm.arrays import binary_array, split_batches, flatten
from dayshare.llm.automaton import TokenAutomaton
from dayshare.llm.corpus import select_document_texts
from dayshare.llm.presplit import build_character_classes, mark_word_starts

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes that map to themselves in a tokenizer file. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer: the automaton, the bytes of each token id, and the added tokens, which are never split."""

    automaton: TokenAutomaton
    labels: pa.Array
    added: dict[bytes, int]
    classes: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts, replacing invalid bytes with U+FFFD. Each distinct word is encoded only once."""
        data, doc_offsets = flatten(
            pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        )
        added_starts, added_ends, added_ids = self._find_added(
            data.tobytes(), doc_offsets
        )
        is_word_start = mark_word_starts(
            data, np.concatenate([doc_offsets, added_starts, added_ends]), self.classes
        )
        for start, end in zip(added_starts.tolist(), added_ends.tolist()):
            is_word_start[start + 1 : end] = False
        word_starts = np.flatnonzero(is_word_start)

        words = binary_array(data, word_starts).dictionary_encode()
        tokens, offsets = self.automaton.encode(*flatten(words.dictionary))
        added_indices = np.arange(len(added_ids))
        encodings = binary_array(
            np.append(tokens, added_ids).astype(TOKEN_DTYPE),
            np.append(offsets, len(tokens) + 1 + added_indices),
        )
        encoding_indices = words.indices.to_numpy().copy()
        encoding_indices[np.searchsorted(word_starts, added_starts)] = (
            len(words.dictionary) + added_indices
        )
        ids, word_offsets = flatten(encodings.take(encoding_indices))
        return binary_array(
            ids, word_offsets[np.searchsorted(word_starts, doc_offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, doc_offsets = flatten(packed_ids.fill_null(b""))
        labels = pa.concat_arrays([self.labels, pa.array([b""])])
        text, offsets = flatten(
            labels.take(np.minimum(data.view(TOKEN_DTYPE), len(self.labels)))
        )
        texts = binary_array(
            text, offsets[doc_offsets // TOKEN_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _find_added(self, text: bytes, doc_offsets: np.ndarray) -> np.ndarray:
        matches = []
        if any(token in text for token in self.added):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            )
            for start, end in pairwise(doc_offsets.tolist()):
                matches += [
                    (*match.span(), self.added[match[0]])
                    for match in pattern.finditer(text, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in ``tokenizers`` format, by default from ``$TOKENIZER_DIR``.

    Only the driver reads the file. Tasks receive the compiled tables, whose size is bounded by the vocabulary.
    """
    return _compile_tokenizer(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``, without truncating, padding or inserting special tokens.

    Null and empty texts produce no tokens. Rows are deduplicated by ``doc_id`` and dropped if it is null.
    """

    def encode_batches(batches):
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"])}
            )

    return select_document_texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``. Null ids decode to an empty string."""

    def decode_batches(batches):
        for batch in split_batches(batches, "ids"):
            yield batch.append_column("text", tokenizer.decode(batch["ids"]))

    encoded_df = encoded_df.drop("text")
    return encoded_df.mapInArrow(
        decode_batches, encoded_df.withColumn("text", F.lit(None).cast("string")).schema
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(file_content: bytes) -> Tokenizer:
    config = json.loads(file_content)
    _validate_byte_level_config(config)
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin_1 = {0x100 + index: byte for index, byte in enumerate(non_printable_bytes)}

    def token_to_bytes(token: str) -> bytes:
        return token.translate(to_latin_1).encode("latin-1")

    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    vocab = {
        token_to_bytes(token): token_id
        for token, token_id in config["model"]["vocab"].items()
    }
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    automaton = TokenAutomaton.compile(
        vocab, [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges]
    )
    id_to_token = {
        token_id: token for token, token_id in (vocab | added_tokens).items()
    }
    labels = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
    )
    return Tokenizer(automaton, labels, added_tokens, build_character_classes())


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space, affixes or dropout can be compiled"
        )
