"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring, and a document maps to the first node at
or after its hashed id. Documents on the same *arc*, the range between two adjacent nodes, share a
probe sequence. Overflow can therefore be planned from per-arc row counts, and each row is assigned
by its rank within its arc. Rows are shuffled once and processed with built-in functions only.
"""

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayshare.llm.corpus import deduplicate_by_key, with_offsets

# Limit the ring size because the ring and its counts are held on the driver and embedded in the query plan.
MAX_RING_NODES = 1 << 20


def assign_shards(
    docs: DataFrame, shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add or replace the columns ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard).

    Each shard gets at most ``1 + slack`` times the mean row count, rounded up; without slack, row
    counts differ by at most one. More slack reassigns fewer rows when shards or rows are added.
    Assignment depends only on ``doc_id``, so texts may be null and duplicate texts cause no skew.
    Rows are deduplicated by id and null ids are dropped.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring takes 1 to {MAX_RING_NODES} nodes in all, and slack cannot be negative"
        )
    points, node_shards = zip(
        *build_hash_ring(docs.sparkSession, shards, virtual_nodes)
    )
    df = (
        deduplicate_by_key(docs)
        .drop("shard", "slot")
        .select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    )
    df = df.withColumn(
        "arc", _count_points_below(points, F.xxhash64("doc_id")) % len(points)
    )
    arc_counts = dict(df.groupBy("arc").count().collect())
    assignments = plan_shard_assignments(
        [arc_counts.get(arc, 0) for arc in range(len(points))], node_shards, slack
    )

    lookup = _large_literal(
        assignments,
        "array<array<struct<first_rank: long, shard: int, first_slot: long>>>",
    )
    assignment = F.element_at(
        F.filter(
            lookup[F.col("arc")], lambda entry: entry.first_rank <= F.col("offset")
        ),
        -1,
    )
    assigned = with_offsets(df, "arc", F.lit(1)).withColumn("stop", assignment)
    slot = F.col("stop.first_slot") + F.col("offset") - F.col("stop.first_rank")
    return assigned.select("row.*", "stop.shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to ``PATH/shard=N/`` as Parquet files sorted by ``slot``."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted ``(hash, shard)`` pairs. A node's hash is independent of other shards."""
    shard = F.expr(f"int(id DIV {virtual_nodes})")
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(shards * virtual_nodes, numPartitions=1).select(
        F.xxhash64(shard, replica), shard
    )
    return sorted(map(tuple, nodes.collect()))


def plan_shard_assignments(
    arc_counts: list[int], node_shards: list[int], slack: float
) -> list[list[dict]]:
    """Split each arc into row ranges, returning the first rank, target shard and first slot of each range.

    Each shard is first filled from its own arcs, proportionally if they exceed its capacity.
    Overflow rows probe clockwise and are assigned to the first shards with remaining capacity.
    """
    total_rows = sum(arc_counts)
    shards = max(node_shards) + 1
    balanced_sizes = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    capacity = (
        [math.ceil((1 + slack) * total_rows / shards)] * shards
        if slack
        else balanced_sizes
    )
    load = [0] * shards
    n_assigned = [0] * len(arc_counts)
    assignments = [[] for _ in arc_counts]

    def assign_rows(arc: int, shard: int, n_rows: int) -> None:
        if n_rows:
            assignments[arc].append(
                {
                    "first_rank": n_assigned[arc],
                    "shard": shard,
                    "first_slot": load[shard],
                }
            )
            n_assigned[arc] += n_rows
            load[shard] += n_rows

    pending = Counter()
    for shard, n_rows in zip(node_shards, arc_counts):
        pending[shard] += n_rows
    for arc, (shard, n_rows) in enumerate(zip(node_shards, arc_counts)):
        assign_rows(
            arc,
            shard,
            min(
                n_rows,
                n_rows * (capacity[shard] - load[shard]) // max(pending[shard], 1),
            ),
        )
        pending[shard] -= n_rows
    for arc, n_rows in enumerate(arc_counts):
        node = arc
        while n_assigned[arc] < n_rows:
            node = (node + 1) % len(node_shards)
            assign_rows(
                arc,
                node_shards[node],
                min(
                    n_rows - n_assigned[arc],
                    capacity[node_shards[node]] - load[node_shards[node]],
                ),
            )
    return assignments


def _count_points_below(points: list[int], position: Column) -> Column:
    """Count the sorted ``points`` that are less than ``position`` using binary search."""
    points_array = _large_literal(points, "array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(len(points).bit_length()))])

    def bisect_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(points_array, low + step - 1) < position, low + step
        ).otherwise(low)

    return F.aggregate(steps, F.lit(0), bisect_step)


def _large_literal(values: list, data_type: str) -> Column:
    """Build a large literal from a JSON string, which the optimiser parses only once."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
