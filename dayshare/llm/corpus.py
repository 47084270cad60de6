"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from dayshare.sources import files
from dayshare.sources.workspace import materialize

# Maximum row count for broadcasting a narrow table (a few numeric columns); larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

# Hot keys are salted into buckets sized so that each task gets about this many, which balances the load.
PIECES_PER_TASK = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``NAME.parquet``, which may be a file or a directory."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key, and keep the row with the greatest ``order_col`` value for each key.

    Only the keys are shuffled to detect duplicates; full rows are shuffled only for duplicate keys.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys_df.count():
        return df
    duplicate_keys_df = materialize(duplicate_keys_df, "repeated-ids")
    sort_key = F.struct(
        *{order_col} & set(df.columns), F.xxhash64(F.to_json(F.struct("*")))
    )
    deduped_df = (
        semi_join(df, duplicate_keys_df)
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
    )
    return anti_join(df, duplicate_keys_df).union(deduped_df.select("row.*"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, and ``text`` as non-null UTF-8 bytes."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    )


def to_utf8_bytes(text: str) -> Column:
    """Cast the named string column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def join_lookup(
    df: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized lookup table with unique keys to distinct rows whose join keys may be skewed.

    A lookup table too large to broadcast uses a salted shuffle join: rows with a hot key are salted
    by row hash, and the lookup row is replicated for each salt. A key is hot only if it exceeds one
    bucket, so the broadcast list of hot keys has fewer than ``PIECES_PER_TASK`` entries per task.
    """
    on = list(on)
    if stored.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(stored), on, how)
    rows_per_salt = df.count() // (PIECES_PER_TASK * get_shuffle_partitions(df)) + 1
    salt_counts_df = df.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys_df = F.broadcast(
        materialize(salt_counts_df.filter("salts > 1"), "hot-keys")
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(hot_keys_df, on, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    replicated_df = stored.join(hot_keys_df, on, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that have a match in the materialized ``keys_df``, using all its columns as join keys."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that have no match in the materialized ``keys_df``, using all its columns as join keys."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"all_rows.{name}") == F.col(f"listed_keys.{name}")
        for name in keys_df.columns
    ]
    return df.alias("all_rows").join(
        broadcast_if_small(keys_df).alias("listed_keys"), join_conditions, how
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(df: DataFrame, total_size: int, shard_size: int) -> int:
    """Return enough shards to average at most ``shard_size`` each, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), -(-total_size // shard_size))


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by the integer ``shard`` column, assigning shards to partitions round-robin.

    Hash partitioning would give some tasks twice the average load.
    """
    return df.repartitionById(get_shuffle_partitions(df), "shard").groupBy("shard")


def with_offsets(df: DataFrame, group_col: str, weight: Column) -> DataFrame:
    """Add ``offset``: the cumulative weight of the preceding rows in the group, ordered by hashed ``doc_id``.

    The hash range is split into buckets, and running totals are computed within each. The single task
    that combines a group sees only one total per bucket, so groups can be arbitrarily large.
    """
    doc_hash = F.xxhash64("doc_id")
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    df = df.withColumn("cell", F.shiftright(doc_hash, 64 - bucket_bits))
    bucket_totals_df = df.groupBy(group_col, "cell").agg(F.sum(weight).alias("weight"))
    bucket_offset = F.sum("weight").over(
        Window.partitionBy(group_col).orderBy("cell")
    ) - F.col("weight")
    bucket_window = (
        Window.partitionBy(group_col, "cell")
        .orderBy(doc_hash, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = df.join(
        bucket_totals_df.select(group_col, "cell", bucket_offset.alias("offset")),
        [group_col, "cell"],
    )
    return joined_df.withColumn(
        "offset", F.col("offset") + F.sum(weight).over(bucket_window) - weight
    ).drop("cell")
