import math

import numpy as np
import pytest

from dayshare.llm.topk_search import SlicedBlock, build_index, quantise, search
from dayshare.sources.tables import create_small_dataframe


def best(vectors: dict[int, list[int]], query_id: int, k: int) -> list[tuple]:
    scores = [
        (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
        for vec_id, vector in vectors.items()
    ]
    top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(top_k, 1)
    ]


def run_search(spark, rows: list[tuple], k: int, **search_kwargs) -> list[tuple]:
    records = [
        {"vec_id": vec_id, "embedding": embedding, "score": "mine", "vector": "mine"}
        for vec_id, embedding in rows
    ]
    vectors_df = quantise(
        create_small_dataframe(
            spark,
            records,
            "vec_id long, embedding array<float>, score string, vector string",
        )
    )
    result_df = search(
        build_index(vectors_df, block_rows=70),
        vectors_df.filter("vec_id % 10 = 0"),
        k,
        **search_kwargs
    )
    return sorted(map(tuple, result_df.collect()))


def test_search_matches_brute_force_with_ties_and_invalid_vectors(spark):
    valid = dict(
        enumerate(
            np.random.default_rng(0)
            .normal(0, 0.2, (300, 12))
            .astype(np.float32)
            .tolist(),
            -50,
        )
    )
    valid |= dict.fromkeys(range(300, 420), valid[7]) | {
        420: [0.0] * 12,
        430: [],
        440: [0.5, -3.0],
        441: [0.25] * 20,
    }
    invalid = [
        (500, None),
        (510, [None, 1.0]),
        (520, [math.nan]),
        (530, [1.0, -math.inf]),
        (540, [1e30]),
    ]
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in valid.items()
    }
    expected = [
        entry
        for vec_id in sorted(vectors)
        if vec_id % 10 == 0
        for entry in best(vectors, vec_id, 5)
    ]
    rows = [*valid.items(), *invalid, (0, valid[0]), (10, None), (None, [9.0])]
    assert run_search(spark, rows, 5, tile_queries=20) == expected


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert run_search(spark, [(0, [1.0]), (1, [-1.0]), (2, [0.5])], 5) == [
        (0, 1, 2, 32768),
        (0, 2, 1, -65536),
    ]
    assert (
        run_search(spark, [(0, [1.0])], 5)
        == run_search(spark, [(1, [1.0])], 5)
        == run_search(spark, [], 5)
        == []
    )


@pytest.mark.parametrize("largest", [0, 1, 3, 300, 10**9])
def test_bitmap_sums_are_exact_at_any_magnitude(largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (130, 7))
    ids = np.arange(130)
    vectors = dict(enumerate(matrix.tolist()))
    actual = SlicedBlock.of(ids, matrix).top(ids[:9], matrix[:9], 4)
    expected = [
        (query_id, vec_id, score)
        for query_id in range(9)
        for _, _, vec_id, score in best(vectors, query_id, 4)
    ]
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)
