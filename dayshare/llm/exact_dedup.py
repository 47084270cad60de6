"""Exact deduplication using a sharded cuckoo-filter index.

A document's *content* is its text with ASCII whitespace removed. Only a 64-bit digest of it is sent to
its shard's filter. A miss proves that the content is new, so most texts are never shuffled.
Filter tags and digests can both collide, so hits are verified by comparing the full content.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm.corpus import (
    semi_join,
    anti_join,
    join_lookup,
    deduplicate_by_key,
    compute_shard_count,
)
from dayshare.llm.cuckoo import CuckooFilter
from dayshare.sources import files
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import materialize

WHITE_SPACE = " \t\n\v\f\r"
DIGESTS_PER_SHARD = 1_000_000

_FILTER_SCHEMA = "shard int, tags binary, digests binary"
_CONTENT_SCHEMA = "shard int, digest long, content string, doc_id long"


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256`` for each document.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id. Null, empty
    and blank texts are all treated as equal. Duplicate ids count once and null ids are dropped.
    """
    index = ContentIndex.empty(
        docs.sparkSession, compute_shard_count(docs, docs.count(), DIGESTS_PER_SHARD)
    )
    return index.insert(docs)[0]


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicate_groups`` marks as kept, with all their columns."""
    duplicates = exact_duplicate_groups(docs).filter(~F.col("kept"))
    return anti_join(
        deduplicate_by_key(docs),
        materialize(duplicates.select("doc_id"), "exact-copies"),
    )


@dataclass(frozen=True)
class ContentIndex:
    """An incremental deduplication index: one cuckoo filter per shard, and the contents bucketed by shard.

    The index is immutable: ``insert`` and ``delete`` return a new one.
    """

    shards: int
    filters: DataFrame
    contents: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> "ContentIndex":
        """Create an empty index. Filters grow as needed; plan for about a million distinct contents per shard."""
        return cls(
            shards,
            create_small_dataframe(spark, [], _FILTER_SCHEMA),
            create_small_dataframe(spark, [], _CONTENT_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentIndex":
        """Load an index written by ``save``."""
        path = files.literal(path)
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        contents = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/contents")
        return cls(
            spark.read.parquet(f"{path}/layout").first().shards, filters, contents
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with the contents partitioned by shard."""
        contents = self.contents.repartition("shard").sortWithinPartitions(
            "shard", "digest"
        )
        contents.write.parquet(f"{path}/contents", partitionBy="shard")
        self.filters.write.parquet(f"{path}/filters")
        create_small_dataframe(
            self.filters.sparkSession, [{"shards": self.shards}], "shards int"
        ).write.parquet(f"{path}/layout")

    def insert(self, docs: DataFrame) -> tuple[DataFrame, "ContentIndex"]:
        """Deduplicate a batch as ``exact_duplicate_groups`` does, and return the decisions and the updated index.

        An already indexed document is always kept over later duplicates, and counts as one member of its group.
        """
        texts = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
        doc_digests = self._keyed(texts).select(
            "doc_id", "shard", "digest", F.sha2("content", 256).alias("text_sha256")
        )
        doc_digests = materialize(doc_digests, "digests")
        updated_filters = self._updated(
            doc_digests.select("digest").mapInArrow(
                _cap_digest_occurrences, "digest long"
            ),
            CuckooFilter.admit,
        )
        hits = materialize(
            updated_filters.select("shard", F.explode("hits").alias("digest")), "hits"
        )
        candidate_ids = materialize(
            join_lookup(doc_digests, hits, hits.columns, "left_semi").select("doc_id"),
            "suspects",
        )
        candidates = self._keyed(semi_join(texts, candidate_ids))
        groups = materialize(
            _group_by_content(candidates, semi_join(self.contents, hits)),
            "equal-contents",
        )

        joined = join_lookup(doc_digests, groups, ["text_sha256"])
        keep_id = F.coalesce("keep_id", "doc_id")
        decisions = joined.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
        duplicate_ids = joined.filter("was_live OR doc_id != keep_id").select("doc_id")
        new_contents = self._keyed(
            texts.join(duplicate_ids, "doc_id", "left_anti")
        ).drop("text")
        return decisions, replace(
            self,
            filters=updated_filters.drop("hits"),
            contents=self.contents.unionByName(new_contents),
        )

    def delete(self, docs: DataFrame) -> "ContentIndex":
        """Return a new index without these documents' contents, ignoring any that are not indexed."""
        to_delete = (
            self._keyed(docs.select("text"))
            .select("shard", "digest", "content")
            .distinct()
        )
        to_delete = materialize(to_delete, "deleted-contents")
        contents = self.contents.join(to_delete, to_delete.columns, "left_anti")
        unused_digests = to_delete.select("shard", "digest").join(
            contents, ["shard", "digest"], "left_anti"
        )
        return replace(
            self,
            filters=self._updated(unused_digests, CuckooFilter.delete).drop("hits"),
            contents=contents,
        )

    def digest_of(self, content: Column) -> Column:
        """Return the 64-bit content hash used as the filter key."""
        return F.xxhash64(content)

    def _keyed(self, texts: DataFrame) -> DataFrame:
        texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
        content = reduce(
            lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, F.col("text")
        )
        contents = texts.withColumn("content", content)
        return self._sharded(
            contents.withColumn("digest", self.digest_of(F.col("content")))
        )

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), self.shards).cast("int")
        )

    def _updated(self, digests: DataFrame, update_fn) -> DataFrame:
        """Apply ``update_fn`` to each shard's filter and digests; materialize the filters and the returned ``hits``."""

        def update_shard(key, stored_filter, incoming):
            cuckoo_filter = CuckooFilter(
                *stored_filter["tags"].to_pylist(),
                *stored_filter["digests"].to_pylist(),
            )
            hits = update_fn(cuckoo_filter, map(int, incoming["digest"].to_numpy()))
            state = {
                "tags": [cuckoo_filter.tags.tobytes()],
                "digests": [cuckoo_filter.digests.tobytes()],
            }
            return pa.table(
                {
                    "shard": pa.array(key),
                    **state,
                    "hits": pa.array([hits], pa.list_(pa.int64())),
                }
            )

        cogrouped = self.filters.groupBy("shard").cogroup(
            self._sharded(digests.select("digest")).groupBy("shard")
        )
        return materialize(
            cogrouped.applyInArrow(update_shard, f"{_FILTER_SCHEMA}, hits array<long>"),
            "cuckoo-filters",
        )


def _cap_digest_occurrences(batches):
    """Cap each digest at two occurrences per batch to limit shuffle skew. Two are enough to register a filter hit."""
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch({"digest": np.repeat(digests, np.minimum(counts, 2))})


def _group_by_content(candidates: DataFrame, indexed: DataFrame) -> DataFrame:
    """Group candidate and indexed documents by full content, and pick the one to keep in each duplicate group."""
    ranked = candidates.select(
        "digest", "content", "doc_id", (-F.length("text")).alias("rank")
    )
    groups = ranked.unionByName(
        indexed.drop("shard"), allowMissingColumns=True
    ).groupBy("digest", "content")
    best = F.min(F.struct("rank", "doc_id"))
    groups = groups.agg(
        best.doc_id.alias("keep_id"),
        best.rank.isNull().alias("was_live"),
        F.count("*").alias("size"),
    )
    output_columns = (
        F.sha2("content", 256).alias("text_sha256"),
        "keep_id",
        "was_live",
        F.col("size").alias("group_size"),
    )
    return groups.filter("size > 1").select(*output_columns)
