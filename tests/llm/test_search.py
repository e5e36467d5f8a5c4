from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from onemark.llm import queries
from onemark.llm.search import BlockIndex, top_k
from onemark.llm.vectors import quantize
from tests.llm import brute_force
from tests.llm.tables import table, with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run_top_k(spark, query_rows, candidate_rows, k, **options):
    dfs = (
        with_colliding_columns(table(spark, rows, VECTORS_SCHEMA), "id")
        for rows in (query_rows, candidate_rows)
    )
    return sorted(map(tuple, top_k(*dfs, k, **options).collect()))


@pytest.mark.parametrize("largest", [1, 60, 10**5, 10**9])
def test_sharded_and_tiled_search_matches_brute_force_with_ties(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (700, 4))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(700).tolist(), vectors.tolist()))
    actual = run_top_k(spark, rows[::10], rows, 7, shard_rows=300, tile_rows=30)
    assert actual == brute_force.top_k(rows[::10], rows, 7)


def test_prunes_blocks_with_low_upper_bound():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (6400, 40))
    vectors[np.arange(6400), np.arange(6400) % 40] = 100
    index = BlockIndex(np.arange(6400), vectors)
    _, _, scores = index.search(vectors[:50], 5)
    assert (scores.reshape(50, 5) == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.05 * 50 * 200


def test_handles_null_duplicate_ragged_and_empty_inputs(spark):
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, None), (None, [9, 9])]
    assert run_top_k(spark, [rows[0], rows[0], *rows[3:]], rows, 20) == [
        *[(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]
    assert run_top_k(spark, rows[:1], rows, 1, skip_own_id=False) == [(1, 1, 1, 5)]
    assert run_top_k(spark, rows, [], 3) == run_top_k(spark, [], rows, 3) == []
    assert run_top_k(spark, rows[:1], rows[:1], 3) == []


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [nan],
        [inf],
        [-inf],
        [-(2.0**127)],
    ]
    df = table(spark, [(vector,) for vector in vectors], "v array<float>")
    quantized = [row[0] for row in df.select(quantize("v", 64)).collect()]
    assert quantized == [[32, -1, 63], [], *[None] * 5, [-(2**133)]]


def test_search_includes_large_magnitude_vectors(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [5e7, 0.0]), (20, [0.0, 5e7])]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())
    ) == [
        *[(0, 1, 2, 204_800_000_000), (0, 2, 1, 2048), (0, 3, 20, 0)],
        *[(20, 1, 0, 0), (20, 2, 1, 0), (20, 3, 2, 0)],
    ]


def test_scores_are_exact_and_int64_overflow_raises_only_for_returned_rows(spark):
    rng = np.random.default_rng(1)
    query = [(0, [2**62, 2**62, 1])]
    samples = rng.integers(0, [2**62, 9], (300, 2)).tolist()
    rows = [
        (n, [large, -large - 5 * (n % 2), small])
        for n, (large, small) in enumerate(samples)
    ]
    assert run_top_k(spark, query, rows, 70, shard_rows=100) == brute_force.top_k(
        query, rows, 70
    )
    with pytest.raises(SparkRuntimeException, match="does not fit in 64 bits"):
        run_top_k(spark, query, rows, 200)
