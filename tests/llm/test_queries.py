"""Validate the corpus queries on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import runpy
import zlib
from collections import Counter
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from dayshare.llm import queries, queries_sql
from dayshare.llm.corpus import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import collect_by_id


@pytest.fixture(scope="module")
def database(sample_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def supplied(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def check_columns_and_collect(df, expected_schema: str) -> list:
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    return sorted(df.collect())


@pytest.mark.parametrize(
    "query",
    [queries.exact_topk_search, queries.cuckoo_exact_dedup, queries.fm_substring_dedup],
)
def test_query_matches_reference_sql(spark, sample_dir, database, query):
    reference_sql = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(
        query(spark, sample_dir), database.sql(reference_sql).to_arrow_table()
    )


def test_unigram_scores_match_reference_sql_and_trigrams_score_higher(
    spark, sample_dir, database, supplied
):
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in supplied]
    database.register(
        "splits", pa.table({"doc_id": list(supplied), "held_out": is_held_out})
    )
    scores = queries.language_model_scoring(spark, sample_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        database.sql(queries_sql.UNIGRAM_SCORES).to_arrow_table(),
    )
    held_out_pdf = scores.to_pandas().query("held_out")
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0


def test_simhash_dedup_reports_hex_fingerprints(spark, sample_dir, supplied):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in sorted(supplied.items())
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.find_near_duplicate_groups(
            fingerprints
        ).items()
    ]
    expected_schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert (
        check_columns_and_collect(
            queries.simhash_near_dedup(spark, sample_dir), expected_schema
        )
        == expected
    )


def test_suffix_array_dedup_reports_removed_bytes_and_remaining_text_digest(
    spark, sample_dir, supplied
):
    expected = []
    for doc_id, removed in sorted(
        brute_force.find_repeated_bytes(supplied, 400).items()
    ):
        remaining = bytes(
            byte
            for pos, byte in enumerate(supplied[doc_id].encode())
            if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(remaining) + len(removed),
                len(removed),
                len(brute_force.positions_to_spans(removed)),
                sha256(remaining),
            )
        )
    expected_schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert (
        check_columns_and_collect(
            queries.suffix_array_dedup(spark, sample_dir), expected_schema
        )
        == expected
    )


def test_bpe_and_packing_report_token_checksums(
    spark, sample_dir, supplied, library_tokenizer
):
    tokens_by_doc = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in supplied.items()
    }
    expected_schema = (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert check_columns_and_collect(
        queries.bpe_round_trip(spark, sample_dir), expected_schema
    ) == [
        (
            doc_id,
            len(tokens_by_doc[doc_id]),
            sha256(np.array(tokens_by_doc[doc_id], "<u4").tobytes()),
            sha256(text.encode()),
        )
        for doc_id, text in sorted(supplied.items())
    ]
    bigint_columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    expected_schema = " bigint, ".join([*bigint_columns, "source string"])
    chunks = check_columns_and_collect(
        queries.mixture_packing(spark, sample_dir), expected_schema
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    ) + len(tokens_by_doc)
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                [*tokens_by_doc[chunk.doc_id], 0][chunk.start :][: chunk.length], "<u4"
            )
        )


def test_shards_are_balanced_and_report_sizes_and_checksums(
    spark, sample_dir, supplied
):
    expected_schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = check_columns_and_collect(
        queries.ring_sharding(spark, sample_dir), expected_schema
    )
    encoded = sorted((doc_id, text.encode()) for doc_id, text in supplied.items())
    assert [row[:4] for row in rows] == [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    shard_counts = Counter(row.shard for row in rows)
    assert (
        sorted(shard_counts) == list(range(24))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )


def test_quality_classifier_predicts_held_out_documents_without_label_leakage(
    spark, sample_dir, database, tmp_path
):
    scores_df = queries.quality_classifier(spark, sample_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows, labels = (
        collect_by_id(scores_df),
        database.sql("SELECT doc_id, quality FROM labels").fetchall(),
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in labels
                if rows[doc_id].held_out
            ]
        )
        > 0.92
    )

    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    training_labels_df = read_corpus_table(spark, sample_dir, "labels").where(
        ~queries.held_out(4)
    )
    training_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.quality_classifier(spark, str(tmp_path)), scores_df)


def test_query_runs_from_cli(spark, sample_dir, supplied, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["dayshare.llm", "ring_sharding", sample_dir, "--save", f"{tmp_path}/shards"],
    )
    runpy.run_module("dayshare.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(supplied)
