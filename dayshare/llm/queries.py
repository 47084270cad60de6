"""Queries that run each corpus operator on a full table. Large outputs are hashed so that runs can be compared."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm import (
    bpe,
    exact_dedup,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    topk_search,
)
from dayshare.llm.corpus import read_corpus_table, select_document_texts
from dayshare.llm.crf import ChainField


def held_out(num_buckets: int) -> Column:
    """Return a predicate that selects a deterministic holdout split by hashing ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets == 2


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ChainField:
    """Train the quality model on ``docs`` using the labels in ``data_dir``, with a 25% holdout."""
    return quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of three-word shingles, linking pairs within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_topk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every embedding whose id is a multiple of 50."""
    vectors = topk_search.quantise(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return topk_search.search(
        topk_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 400 bytes and return removal statistics per document."""
    return suffix_dedup.remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the documents held out from training."""
    docs = _read_documents(spark, data_dir)
    scores = quality.score_quality(
        docs, train_corpus_quality_model(spark, docs, data_dir)
    )
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out(4).alias("held_out"), "score", predicted.alias("predicted")
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences that each match the corpus's source mix. Return one row per chunk."""
    chunks = packing.pack_documents(
        _read_documents(spark, data_dir),
        bpe.load_tokenizer(tokenizer),
        window=1024,
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    compiled_tokenizer = bpe.load_tokenizer(tokenizer)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), compiled_tokenizer),
        compiled_tokenizer,
    ).select(
        "doc_id",
        F.expr(f"length(ids) DIV {bpe.TOKEN_DTYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    scores, model = language_model.train_and_score(
        _read_documents(spark, data_dir), training=~held_out(7)
    )
    train_tokens = F.lit(model.layout.train_tokens).cast("long").alias("train_tokens")
    count_columns = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out(7).alias("held_out"), *count_columns, "base_score", "score"
    )


def cuckoo_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.exact_duplicate_groups(_read_documents(spark, data_dir))


def fm_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words found in earlier documents and return removal statistics per document."""
    deduplicated = substring_dedup.remove_duplicate_passages(
        _read_documents(spark, data_dir), min_words=50
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one."""
    texts = select_document_texts(_read_documents(spark, data_dir))
    size = F.length("text").cast("long") + 8
    metadata = texts.select(
        "doc_id", size.alias("size"), F.crc32("text").alias("text_crc32")
    )
    assigned = sharding.assign_shards(
        metadata.withColumn("law", F.lit("rows")), shards=24
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
