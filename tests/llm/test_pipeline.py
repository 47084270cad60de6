"""Test each pipeline stage in isolation, and the full pipeline on the sample tables."""

import numpy as np
import pytest

import corpus_pipeline
from dayshare.llm.corpus import read_corpus_table
from dayshare.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents


def without_exact_copies(texts: dict[int, str]) -> dict[int, str]:
    return {
        doc_id: texts[doc_id]
        for doc_id, group in brute_force.find_exact_duplicate_groups(texts).items()
        if group[0] == doc_id
    }


def without_near_copies(texts: dict[int, str]) -> dict[int, str]:
    groups = brute_force.find_near_duplicate_groups(
        {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}
    )
    return {doc_id: texts[doc_id] for doc_id in groups.values()}


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    deduplicated = {}
    for doc_id, removed in brute_force.find_repeated_bytes_or_words(
        texts, 400, 51
    ).items():
        offsets = np.cumsum(
            [0, *(len(char.encode()) for char in texts[doc_id])]
        ).tolist()
        remaining = "".join(
            char
            for char, span in zip(texts[doc_id], map(range, offsets, offsets[1:]))
            if removed.isdisjoint(span)
        )
        if brute_force.words(remaining) or not removed:
            deduplicated[doc_id] = remaining
    return deduplicated


@pytest.fixture(scope="module")
def labels_dir(spark, texts, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("labels")
    labels = [
        {"doc_id": doc_id, "quality": int(text.endswith("."))}
        for doc_id, text in texts.items()
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_exact_copies, without_exact_copies),
        (corpus_pipeline.drop_near_copies, without_near_copies),
        (corpus_pipeline.cut_repeated_passages, without_repeats),
    ],
)
def test_dedup_stage_matches_brute_force_on_edge_cases(
    spark, docs, texts, labels_dir, stage, expected
):
    result_df = stage(spark, docs, labels_dir)
    rows = collect_by_id(result_df)
    assert result_df.dtypes == docs.dtypes and all(
        set(row[5:]) == {"mine"} for row in rows.values()
    )
    assert {doc_id: row.text or "" for doc_id, row in rows.items()} == expected(texts)
    assert all(row.n_chars in (None, len(row.text or "")) for row in rows.values())


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, labels_dir
):
    over_limit, at_limit = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("a", 51), ("b", 50))
    )
    texts = {
        1: f"one {over_limit} two",
        2: f"six {over_limit} end",
        3: over_limit,
        4: f"one {at_limit} two",
        5: f"six {at_limit} end",
    }
    rows = collect_by_id(
        corpus_pipeline.cut_repeated_passages(
            spark, documents(spark, texts), labels_dir
        )
    )
    assert len(over_limit) < 200
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        1: "onetwo",
        2: "sixend",
        4: texts[4],
        5: texts[5],
    }


@pytest.mark.usefixtures("tokenizer_dir")
def test_quality_filter_and_packing_handle_edge_cases(spark, docs, texts, labels_dir):
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, labels_dir)
    rows = collect_by_id(filtered_df)
    assert (
        filtered_df.dtypes == docs.dtypes
        and len(rows) > 70
        and all(row.text.endswith(".") for row in rows.values())
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, labels_dir)
    assert collect_by_id(packed_df.filter("start = 0")).keys() == texts.keys()


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_input(spark, no_docs, labels_dir):
    no_docs.write.parquet(f"{labels_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, labels_dir).count() == 0


def test_packed_tokens_decode_to_filtered_and_deduplicated_text(
    spark, sample_dir, library_tokenizer
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    filtered_texts = {
        row.doc_id: row.text
        for row in corpus_pipeline.keep_good_documents(
            spark, docs_df, sample_dir
        ).collect()
    }
    expected = without_repeats(
        without_near_copies(without_exact_copies(filtered_texts))
    )
    assert 0.6 * docs_df.count() < len(expected) < len(filtered_texts) < docs_df.count()

    tokens_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, sample_dir).collect(), key=lambda chunk: chunk.start
    ):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert {
        doc_id: library_tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
