"""Exact top-k inner-product search over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index is split into blocks of rows. A block stores one row bitmap (a *slice*) per dimension and
bit of the quantised values. Adding slices with bitwise operations computes the scores of all rows
at once, and the top k are selected by scanning from the most significant slice down. Query blocks
and index blocks are cogrouped into tiles, so neither side is broadcast or fully held in memory.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayshare.llm.arrays import expand_sizes
from dayshare.llm.corpus import deduplicate_by_key, get_shuffle_partitions
from dayshare.sources.workspace import materialize

_BLOCKS_PER_TILE = 64
_QUERY_BATCH_SIZE = 16


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are deduplicated by id, keeping the greatest vector, and null ids are dropped. Vectors are
    also dropped if they are null, contain a null or non-finite component, or have a squared norm
    that would overflow a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    ).filter(squared_norm < 2.0**63)
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Build a persistable bit-sliced index of quantised vectors, with about ``block_rows`` rows per block."""

    def build_block(table: pa.Table) -> pa.Table:
        ids, matrix = _to_ids_and_matrix(table.sort_by("vec_id"))
        block = SlicedBlock.of(ids, matrix)
        slices = {"bits": [len(block.slices)], "slices": [block.slices.tobytes()]}
        return pa.table(
            {
                "block": table["block"][:1],
                "ids": [block.ids],
                "lowest": [block.lowest],
                **slices,
            }
        )

    n_blocks = max(1, -(-vectors.count() // block_rows))
    grouped = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
    ).groupBy("block")
    schema = "block long, ids array<long>, lowest array<long>, bits long, slices binary"
    return materialize(grouped.applyInArrow(build_block, schema), "bit-sliced-index")


def search(
    index: DataFrame, queries: DataFrame, k: int, tile_queries: int = 8192
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each quantised query's top k rows.

    Self-matches are excluded and ties are broken by ascending id. A query with fewer than k
    candidates returns all of them. Vectors of different lengths are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(block_table: pa.Table, query_table: pa.Table) -> pa.Table:
        query_ids, weights = _to_ids_and_matrix(query_table)
        top_k = np.zeros((3, 0), np.int64)
        for i in range(len(block_table)):
            block = SlicedBlock.from_row(block_table.slice(i, 1).to_pylist()[0])
            candidates = [top_k]
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                candidates.append(
                    block.top(
                        query_ids[start : start + _QUERY_BATCH_SIZE],
                        weights[start : start + _QUERY_BATCH_SIZE],
                        k,
                    )
                )
            top_k = np.hstack(candidates)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            top_k = top_k[
                :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) < k
            ]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), top_k)))

    n_blocks = max(1, index.count())
    n_tile_rows = max(
        min(n_blocks, get_shuffle_partitions(index)), -(-n_blocks // _BLOCKS_PER_TILE)
    )
    n_tile_columns = max(1, -(-queries.count() // tile_queries))
    left = index.withColumn("tile_row", (F.col("block") % n_tile_rows).cast("int"))
    left = left.withColumn(
        "tile_column", F.explode(F.sequence(F.lit(0), F.lit(n_tile_columns - 1)))
    )
    right = queries.withColumn(
        "tile_row", F.explode(F.sequence(F.lit(0), F.lit(n_tile_rows - 1)))
    )
    right = right.withColumn(
        "tile_column", F.pmod(F.xxhash64("vec_id"), n_tile_columns).cast("int")
    )
    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them.
    tile_keys = "tile_row", "tile_column"
    left, right = (
        df.repartition(get_shuffle_partitions(index), *tile_keys).groupBy(*tile_keys)
        for df in (left, right)
    )
    candidates_df = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class SlicedBlock:
    """An index block sorted by id. ``slices[bit, dimension]`` is the row bitmap for that bit of ``value - lowest``."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "SlicedBlock":
        """Build a block from a matrix with one row per id."""
        min_values = matrix.min(axis=0)
        deltas = (matrix - min_values).T
        n_bits = int(deltas.max(initial=1)).bit_length()
        return cls(
            ids,
            min_values,
            np.stack([_pack_bitmaps(deltas >> bit & 1) for bit in range(n_bits)]),
        )

    @classmethod
    def from_row(cls, row: dict) -> "SlicedBlock":
        """Deserialise a block from an index row."""
        shape = row["bits"], len(row["lowest"]), -(-len(row["ids"]) // 64)
        slices = np.frombuffer(row["slices"], np.uint64).reshape(shape)
        return cls(
            np.array(row["ids"], np.int64), np.array(row["lowest"], np.int64), slices
        )

    def top(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return the query ids, row ids and scores of each query's top k rows in this block."""
        weights = weights[:, : len(self.lowest)]
        sums = self._weighted_sums(weights)
        tied = _pack_bitmaps(self.ids != query_ids[:, None])
        selected = np.zeros_like(tied)
        for bitmap in sums[::-1]:
            candidates = selected | tied & bitmap
            within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
            selected, tied = np.where(within_k, candidates, selected), tied & np.where(
                within_k, ~bitmap, bitmap
            )

        # The remaining tied rows all have the k-th score, so break the tie by ascending id.
        selected, tied = (
            np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little").view(bool)
            for mask in (selected, tied)
        )
        query_idx, row_idx = np.nonzero(
            selected
            | tied & (tied.cumsum(axis=1) + selected.sum(axis=1, keepdims=True) <= k)
        )
        score_bits = (
            sums[:64, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        )
        biased_scores = (score_bits << np.arange(len(score_bits))[:, None]).sum(axis=0)
        scores = (
            biased_scores
            + (
                weights @ self.lowest[: weights.shape[1]]
                + self._complement_excess(weights)
            )[query_idx]
        )
        return np.stack([query_ids[query_idx], self.ids[row_idx], scores])

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return score bitmaps indexed by ``[bit, query]``, offset by a per-query constant.

        Uses shift-and-add: each set bit of a weight adds the dimension's slices, shifted by that bit.
        Negative weights add the complemented slices instead, which keeps every term non-negative.
        """
        n_bits, n_dims, n_words = self.slices.shape
        terms = np.concatenate(
            [self.slices, ~self.slices, np.zeros((n_bits, 1, n_words), np.uint64)],
            axis=1,
        )
        term_idx = np.arange(weights.shape[1]) + n_dims * (weights < 0)
        zero_idx = 2 * n_dims
        indices_by_shift = []
        for shift in range(int(np.abs(weights).max(initial=1)).bit_length()):
            is_set = np.abs(weights) >> shift & 1
            indices_by_shift.append(
                np.sort(np.where(is_set, term_idx, zero_idx), axis=1)[
                    :, : is_set.sum(axis=1).max()
                ].T
            )

        sums = []
        carries = np.zeros((0, len(weights), n_words), np.uint64)
        for bit in range(n_bits + int(np.abs(weights).sum(axis=1).max()).bit_length()):
            addends = [
                terms[bit - shift][idx]
                for shift, idx in enumerate(indices_by_shift)
                if 0 <= bit - shift < n_bits
            ]
            total, carries = _add_bitmaps(np.concatenate([carries, *addends]))
            sums.append(total)
        return np.stack(sums)

    def _complement_excess(self, weights: np.ndarray) -> np.ndarray:
        return weights.clip(max=0).sum(axis=1) * ((1 << len(self.slices)) - 1)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal significance in place using full adders. Return the sum and the carry bitmaps."""
    carries = [bitmaps[:0]]
    while n_adders := len(bitmaps) // 3:
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[expand_sizes(sizes)] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix
