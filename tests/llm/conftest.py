"""Shared corpus and tokenizer fixtures for the operator tests."""

import os

import pytest
import tokenizers
from pyspark.sql import DataFrame

from dayshare.llm import bpe
from tests.llm.samples import make_edge_case_texts, documents


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    """Return the expected contents of ``docs`` after deduplicating by ID and replacing null texts with empty strings."""
    return {doc_id: text or "" for doc_id, text in make_edge_case_texts().items()}


@pytest.fixture(scope="session")
def docs(spark) -> DataFrame:
    """Return the edge-case documents plus duplicate rows, duplicate IDs with null text, and rows with null IDs."""
    rows = list(make_edge_case_texts().items())
    return documents(
        spark,
        rows
        + rows[:20]
        + [(doc_id, None) for doc_id, _ in rows[10:30]]
        + [(None, "no id")] * 2,
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, {})


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> bpe.Tokenizer:
    return bpe.load_tokenizer(f"{tokenizer_dir}/{bpe.DEFAULT_TOKENIZER_FILE}")


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_dir) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/{bpe.DEFAULT_TOKENIZER_FILE}"
    )
