import math
import re
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dayshare.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.samples import collect_by_id


def count_rows_per_shard(rows: dict, num_shards: int) -> list[int]:
    counts = Counter(row.shard for row in rows.values())
    assert {(row.shard, row.slot) for row in rows.values()} == {
        (s, n) for s in range(num_shards) for n in range(counts[s])
    }
    return [counts[shard] for shard in range(num_shards)]


def test_balances_edge_case_documents_and_preserves_columns(docs, texts):
    sharded_df = assign_shards(docs, 24)
    rows = collect_by_id(sharded_df)
    assert {doc_id: row.text or "" for doc_id, row in rows.items()} == texts
    assert sorted(sharded_df.columns) == sorted(docs.columns) and {
        row.offset for row in rows.values()
    } == {"mine"}
    assert (
        max(count_rows_per_shard(rows, 24)) - min(count_rows_per_shard(rows, 24)) <= 1
    )


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_hash_ring_assignment_skips_only_full_shards(spark, slack):
    docs = spark.range(3001).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("position")
    )
    rows, (node_hashes, node_shards) = collect_by_id(
        assign_shards(docs, 7, virtual_nodes=4, slack=slack)
    ), zip(*build_hash_ring(spark, 7, 4))
    counts = count_rows_per_shard(rows, 7)
    num_reassigned = 0
    assert max(counts) == math.ceil((1 + slack) * 3001 / 7)
    for row in rows.values():
        node = bisect_left(node_hashes, row.position)
        num_reassigned += node_shards[node % 28] != row.shard
        while node_shards[node % 28] != row.shard:
            assert counts[node_shards[node % 28]] >= max(counts) - (slack == 0)
            node += 1
    assert 0 < num_reassigned < 1000


def test_adding_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(assign_shards(df, num_shards))
        for df, num_shards in ((docs, 24), (docs.repartition(7), 25))
    )
    assert (
        sum(before[doc_id].shard != after[doc_id].shard for doc_id in before)
        < 0.1 * 20_000
    )


def test_plan_is_native_and_shards_are_written_in_slot_order(spark, tmp_path, capsys):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), 3)
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ] == list(range(167))


def test_fewer_rows_than_shards(spark, no_docs):
    assert (
        max(
            count_rows_per_shard(
                collect_by_id(assign_shards(spark.range(5).toDF("doc_id"), 24)), 24
            )
        )
        == 1
    )
    assert assign_shards(no_docs, 24).count() == 0
