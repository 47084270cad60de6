"""Test the code paths for very large corpora by forcing them on small inputs."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dayshare.llm import corpus, messages, simhash
from dayshare.llm.components import connected_components
from dayshare.llm.exact_dedup import exact_duplicate_groups
from dayshare.sources.tables import create_small_dataframe
from dayshare.sources.workspace import materialize
from tests.llm import brute_force
from tests.llm.samples import collect_by_id


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("nothing_is_small")
def test_join_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 3).otherwise(F.col("id"))
    )
    lookup_df = materialize(
        spark.range(0, 20_000, 3)
        .select(F.col("id").alias("key"), -F.col("id"))
        .toDF("key", "n"),
        "t",
    )
    joined_pdf = (
        corpus.join_lookup(skewed_df, lookup_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf.id) == list(range(20_000))
    assert joined_pdf.n.fillna(1).tolist() == [
        1 if key % 3 else -key for key in joined_pdf.key
    ]
    assert joined_pdf.task.value_counts().max() < 1.4 * len(
        joined_pdf
    ) / corpus.get_shuffle_partitions(skewed_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_exact_duplicate_groups_match_brute_force_without_broadcast(docs, texts):
    expected = {
        doc_id: (group[0], len(group))
        for doc_id, group in brute_force.find_exact_duplicate_groups(texts).items()
    }
    rows = collect_by_id(exact_duplicate_groups(docs))
    assert {
        doc_id: (row.keep_id, row.group_size) for doc_id, row in rows.items()
    } == expected


@pytest.mark.usefixtures("nothing_is_small")
def test_near_duplicate_groups_match_brute_force_without_broadcast(docs, texts):
    expected = brute_force.find_near_duplicate_groups(
        {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}
    )
    rows = collect_by_id(simhash.near_duplicate_groups(docs))
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == expected


@pytest.mark.usefixtures("nothing_is_small")
def test_connected_components_handles_high_degree_node_without_broadcast(spark):
    nodes = random.Random(4).sample(range(1000), 230)
    edges = [(nodes[0], leaf) for leaf in nodes[1:200]] + list(
        zip(nodes[200:], nodes[201:])
    )
    edges_df = create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    rows = connected_components(edges_df, links_per_task=200).collect()
    assert sorted(map(tuple, rows)) == sorted(
        brute_force.components(nodes, edges).items()
    )


def test_hot_shard_messages_are_split_across_tasks(spark, monkeypatch):
    def count_messages(received: pa.Table) -> pa.Table:
        return messages.build_combined_message(received, [[len(received)]])

    def report_sizes(payload: bytes | None, received: pa.Table) -> pa.Table:
        return messages.build_combined_message(
            received, [[len(received)], [len(payload or b"")]]
        )

    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 100)
    sent = [{"block": block, "shard": 0} for block in range(1000)] + [
        {"block": 0, "shard": 1}
    ]
    router = messages.Mail.of(
        create_small_dataframe(spark, sent, messages.MESSAGES), n_blocks=1000
    )
    assert dict(router.gathered(count_messages).count().collect()) == {0: 10, 1: 1}

    shards_df = create_small_dataframe(
        spark, [{"shard": 0, "payload": b"abc"}], "shard int, payload binary"
    )
    _, (message_counts, payload_sizes) = messages.unpack_message_numbers(
        router.answered(shards_df, report_sizes).toArrow(), 2
    )
    assert (
        message_counts.sum() == len(sent)
        and message_counts.max() < 150
        and sorted(payload_sizes) == [0] + [3] * 10
    )
