"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks.
Distinct fingerprints are therefore bucketed into one trie per block and block value, and each
trie is self-joined within a task. A trie that is too large for a task is split again on blocks
of its remaining bits, without missing any matching pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dayshare.llm.arrays import split_batches, mark_run_starts
from dayshare.llm.components import connected_components, union_components
from dayshare.llm.corpus import (
    anti_join,
    join_lookup,
    deduplicate_by_key,
    compute_shard_count,
    select_document_texts,
)
from dayshare.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_PAIR_BATCH_SIZE = 1 << 14


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    trie_size: int = 1 << 16,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in the connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. A text
    shorter than ``shingle_words`` forms a single shingle; a null, empty or blank text has fingerprint
    zero and is matched like any other. Rows are deduplicated by id and null ids are dropped.
    ``trie_size`` limits the number of fingerprints per trie and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 15"
        )
    fingerprints = materialize(
        _compute_fingerprints(select_document_texts(docs), shingle_words),
        "fingerprints",
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    components = connected_components(
        _build_similarity_edges(distinct.drop("copies"), max_distance, trie_size)
    )
    groups = distinct.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    groups = materialize(
        groups.select("fingerprint", F.coalesce("component", "node").alias("smallest")),
        "groups",
    )
    joined = join_lookup(fingerprints, groups, ["fingerprint"])
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``, preserving all columns."""
    duplicates = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return anti_join(
        deduplicate_by_key(docs),
        materialize(duplicates.select("doc_id"), "near-copies"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text by strict bitwise majority over its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_close_pairs(
    values: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of values in the same trie that are within Hamming distance ``max_distance``.

    ``roots`` holds the start offset of each trie, whose values must be distinct and sorted. A node is
    a range of values, and its children are the subranges whose next bit is 0 and 1. Nodes are traversed
    in pairs: each differing bit adds one to the distance, and pairs above ``max_distance`` are pruned.
    """
    bit_prefix_sums = np.zeros((FINGERPRINT_BITS, len(values) + 1), np.int32)
    for bit in range(FINGERPRINT_BITS):
        bit_prefix_sums[bit, 1:] = np.cumsum(values >> bit & 1)
    ends = np.append(roots[1:], len(values))
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.stack([roots, ends, roots, ends, np.zeros_like(roots)]),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        # Single-value nodes cannot branch further, so compute their Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_distance)
        yield a[is_match], b[is_match]

        a, a_end, b, b_end, distance = pairs[:, ~is_leaf_pair]
        prefix_sums = bit_prefix_sums[bit]
        a_mid = a_end - (prefix_sums[a_end] - prefix_sums[a])
        b_mid = b_end - (prefix_sums[b_end] - prefix_sums[b])
        same_bit_pairs = [
            np.stack([a, a_mid, b, b_mid, distance]),
            np.stack([a_mid, a_end, b_mid, b_end, distance]),
        ]
        zero_one_pairs = np.stack([a, a_mid, b_mid, b_end, distance + 1])
        one_zero_pairs = np.stack([a_mid, a_end, b, b_mid, distance + 1])[:, a != b]
        pairs = np.hstack([*same_bit_pairs, zero_one_pairs, one_zero_pairs])
        pairs = pairs[
            :,
            (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_distance),
        ]
        stack += [
            (bit - 1, pairs[:, i : i + _PAIR_BATCH_SIZE])
            for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches):
        for batch in split_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Build edges between near-duplicate fingerprints. Each task emits a spanning forest rather than every pair."""

    def self_join_tries(table: pa.Table) -> pa.Table:
        masks, values = (
            table[name].to_numpy().view(np.uint64) for name in ("mask", "fingerprint")
        )
        order = np.lexsort((values, values & masks, masks))
        masks = masks[order]
        values = values[order]
        nodes = table["node"].to_numpy()[order]
        roots = np.arange(len(values))
        for a, b in find_close_pairs(
            values, np.flatnonzero(mark_run_starts(masks, values & masks)), max_distance
        ):
            roots = union_components(roots, a, b)
        is_non_root = nodes != nodes[roots]
        return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})

    shards = compute_shard_count(
        fingerprints, fingerprints.count() * (max_distance + 1), trie_size
    )
    members = _assign_tries(fingerprints, max_distance + 1, trie_size)
    members = members.select(
        "mask",
        "fingerprint",
        "node",
        F.pmod(F.xxhash64("mask", "shared"), shards).alias("shard"),
    )
    return members.groupBy("shard").applyInArrow(self_join_tries, "a long, b long")


def _assign_tries(fingerprints: DataFrame, n_blocks: int, trie_size: int) -> DataFrame:
    """Assign distinct fingerprints to tries, keyed by a bitmask (``mask``) and the masked value (``shared``)."""
    pending, masks, assignments = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        child_masks = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *(_long_array_literal(_extend_mask(mask, n_blocks)) for mask in masks)
            ),
        )
        members = pending.withColumn("mask", F.explode(child_masks[F.col("mask")]))
        members = members.withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        # A trie with more than 2 ** n_blocks distinct members has enough unmasked bits to split into n_blocks blocks.
        oversized = (
            members.groupBy("mask", "shared")
            .count()
            .filter(F.col("count") > max(trie_size, 2**n_blocks))
        )
        oversized = materialize(oversized.drop("count"), "large-tries")
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        assignments.append(
            join_lookup(members, oversized, oversized.columns, "left_anti")
            if masks
            else members
        )
        pending = (
            join_lookup(members, oversized, oversized.columns, "left_semi")
            if masks
            else None
        )
    return reduce(DataFrame.unionByName, assignments)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unmasked bits into ``n_blocks`` blocks and return ``mask`` extended by each, as signed longs."""
    free_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return [
        mask
        + sum(
            free_bits[
                i * len(free_bits) // n_blocks : (i + 1) * len(free_bits) // n_blocks
            ]
        )
        for i in range(n_blocks)
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")
