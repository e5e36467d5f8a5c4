from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from onemark.llm.hard_negatives import mine_hard_negatives
from onemark.llm.multi_index import MultiIndex
from tests.llm import brute_force
from tests.llm.tables import table, with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<double>, label int"


def run_negative_mining(spark, anchors, candidates, **options):
    def make_vectors_df(rows):
        rows = [
            (n, vector and list(map(float, vector)), label) for n, vector, label in rows
        ]
        return with_colliding_columns(
            table(spark, rows, VECTORS_SCHEMA), "id", "score", "rank", "tile", "variant"
        )

    negatives_df = mine_hard_negatives(
        make_vectors_df(anchors), make_vectors_df(candidates), **options
    )
    return sorted(map(tuple, negatives_df.collect()))


def search(index, vectors, query, windows, k):
    results = index.search(
        query, lambda row_ids: (row_ids, vectors[row_ids] @ query), windows, k
    )
    return [list(zip(ids.tolist(), scores.tolist())) for ids, scores in results]


def brute_force_window_search(vectors, query, windows, k):
    ranked = sorted(enumerate((vectors @ query).tolist()), key=lambda row: -row[1])
    return [
        [row for row in ranked if low <= row[1] <= high][:k] for low, high in windows
    ]


@pytest.mark.parametrize("largest", [2, 200, 10**9])
def test_sharded_and_tiled_mining_is_exact_with_skewed_vectors_and_labels(
    spark, largest
):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (900, 5))
    labels = rng.integers(0, 6, 900)
    vectors[::3], labels[::2] = vectors[0], 0
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))
    actual = run_negative_mining(spark, rows[::11], rows, shard_rows=300, tile_rows=30)
    assert actual and actual == brute_force.hard_negatives(rows[::11], rows)


@settings(max_examples=150)
@given(st.integers(1, 300), st.integers(1, 6), st.integers(1, 50), st.integers(1, 7))
def test_index_search_matches_brute_force(n_rows, dimensions, largest, k):
    rng = np.random.default_rng(n_rows)
    query, *vectors = rng.integers(-largest, largest + 1, (n_rows + 1, dimensions))
    vectors = np.array(vectors)
    windows = np.sort(rng.choice(vectors @ query, (3, 2))).tolist()
    index = MultiIndex(vectors, cell_rows=3)
    for bounds in (windows, windows[:1], [(-inf, inf)]):
        assert search(index, vectors, query, bounds, k) == brute_force_window_search(
            vectors, query, bounds, k
        )


def test_index_prunes_cells_outside_score_window():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 101, (14, 16)).repeat(500, axis=0)
    vectors += rng.integers(-1, 2, vectors.shape)
    index, query = MultiIndex(vectors), vectors[0]
    mid_score = int(np.sort(vectors @ query)[3750])
    windows = [(mid_score - 50, mid_score)]
    assert search(index, vectors, query, windows, 5) == brute_force_window_search(
        vectors, query, windows, 5
    )
    assert 5 <= index.rows_scored < 0.25 * len(vectors)


def test_window_bounds_are_inclusive_and_ties_break_by_lowest_id(spark):
    negatives = [
        (n, [score], 1) for n, score in enumerate([101, 100, 90, 90, 80, 79], 10)
    ]
    rows = [
        (0, [1], 0),
        (1, [100], 0),
        (2, [0], 0),
        (3, [-5], 0),
        (4, [0], 2),
        (5, [-5], 2),
    ]
    assert run_negative_mining(spark, rows[:1], rows + negatives[::-1]) == [
        *[(0, 1, 1, 11, 100, 100), (0, 1, 2, 12, 100, 90), (0, 1, 3, 13, 100, 90)],
        *[(0, 1, 4, 14, 100, 80), (0, 2, 1, 4, 0, 0)],
    ]
    options = {"positives": 1, "negatives": 1, "percents": (0, 89)}
    assert run_negative_mining(spark, rows[:1], rows + negatives, **options) == [
        (0, 1, 1, 14, 100, 80)
    ]


def test_handles_null_duplicate_and_empty_inputs(spark):
    invalid_rows = [(None, [9], 0), (7, None, 0), (8, [9], None)]
    rows = [
        (1, [1, 2], 0),
        (2, [10], 0),
        *[(3, [9], 1)] * 2,
        (4, [], 1),
        (5, [1], 9),
        *invalid_rows,
    ]
    assert run_negative_mining(spark, [rows[0], rows[0], *rows[5:]], rows) == [
        (1, 2, 1, 3, 10, 9),
        (1, 2, 2, 3, 10, 9),
    ]
    assert (
        run_negative_mining(spark, rows, [])
        == run_negative_mining(spark, [], rows)
        == []
    )


def test_scores_large_components_exactly_and_raises_only_on_output_overflow(spark):
    rows = [
        (0, [2**70, 2**70, 1], 0),
        (1, [2**80, -(2**80), 10], 0),
        (2, [3, -3, 9], 1),
    ]
    rows += [(3, [2**90, 0, 0], 0), (4, [-(2**90), 0, 0], 1), (5, [2**91, 0, 0], 1)]
    assert run_negative_mining(spark, rows[:1], rows) == [(0, 1, 1, 2, 10, 9)]
    with pytest.raises(SparkRuntimeException, match="does not fit in 64 bits"):
        run_negative_mining(spark, rows[:1], [*rows, (6, [2**90, 0, -1], 1)])
