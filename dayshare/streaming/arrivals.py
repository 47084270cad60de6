"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires the 'update' output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its duplicates have the same batch timestamp, which
    Spark preserves on replay. Duplicates may arrive years apart, so there is no watermark
    and state grows with the number of distinct rows.
    """
    grouped = stream.withColumn("_at", F.current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_at") == F.max("_at")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
