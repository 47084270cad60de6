"""Pipeline from raw documents to packed training sequences: quality filter, three deduplication stages, packing.

Every stage takes the session, the output of the previous stage, and the input table directory.
Each stage deduplicates by id, drops rows with a null id, passes other columns through
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm import bpe, exact_dedup, packing, quality, simhash, suffix_dedup
from dayshare.llm.corpus import read_corpus_table
from dayshare.llm.queries import train_corpus_quality_model
from dayshare.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in ``sf_dir`` and drop documents that score below 0.7.

    Null and blank texts always fall below the threshold.
    """
    return quality.drop_low_quality(
        docs, train_corpus_quality_model(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, or the first on ties. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicate substrings of 400+ bytes or 51+ words, drop emptied documents, and update ``n_chars``."""
    deduped_df = suffix_dedup.with_deduplicated_text(docs, min_length=400, min_words=51)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids.

    A null or empty text yields a single end token.
    """
    segments_df = packing.pack_documents(
        docs, bpe.load_tokenizer(), window=1024, end_id=0
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
