from collections import Counter
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from onemark import OnemarkError
from onemark.llm import queries
from onemark.llm.orchard import OrchardSearch
from onemark.llm.product_codes import (
    compress,
    decompress,
    train_codebooks,
    with_label_error,
)
from tests.llm import brute_force
from tests.llm.tables import colliding_columns_preserved, table, with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<double>, label int"


def make_vectors_df(spark, rows):
    rows = [
        (n, vector and list(map(float, vector)), label) for n, vector, label in rows
    ]
    return with_colliding_columns(
        table(spark, rows, VECTORS_SCHEMA), "id", "code", "error", "label_error"
    )


@settings(max_examples=150)
@given(st.integers(1, 70), st.integers(1, 6), st.sampled_from([1, 3, 100, 2**40]))
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    size, dimensions, largest
):
    vectors = np.random.default_rng(size).integers(
        -largest, largest + 1, (size + 40, dimensions)
    )
    centroids, points = vectors[:size], vectors[size:]
    indexes, distances = OrchardSearch(centroids).nearest(points)
    assert list(zip(distances.tolist(), indexes.tolist())) == [
        brute_force.nearest_entry(point, centroids.tolist())
        for point in points.tolist()
    ]


def test_search_prunes_most_distance_computations():
    points = np.random.default_rng(1).normal(0, 30, (2064, 4)).round()
    search = OrchardSearch(points[:64])
    search.nearest(points[64:])
    assert search.distances_measured < 0.4 * 64 * 2000


@pytest.mark.parametrize("largest", [3, 1000])
def test_codes_are_independent_of_partitioning_and_report_reconstruction_error(
    spark, largest
):
    vectors = np.random.default_rng(largest).integers(-largest, largest, (300, 6))
    vectors[::3] = vectors[0]
    df = make_vectors_df(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    ).repartition(5)
    codebooks = train_codebooks(df, parts=3, entries=9, rounds=3)
    expected_centroids, expected = brute_force.product_codes(vectors.tolist(), 3, 9, 3)
    assert (codebooks.entries == np.array(expected_centroids)).all()

    result = sorted(decompress(compress(df, codebooks), codebooks).collect())
    assert [
        (row.code, row.error) for row in result
    ] == expected and colliding_columns_preserved(result)
    assert all(
        np.square(np.subtract(r.vector, r.restored)).sum() == r.error for r in result
    )


def test_handles_nulls_duplicates_and_empty_vectors(spark):
    rows = [(None, [7, 7, 7], None), (2, [], None), (3, None, 1), *[(4, [-3], 1)] * 2]
    rows = make_vectors_df(spark, rows)
    codebooks = train_codebooks(rows, parts=2, entries=2, rounds=1)
    assert codebooks.entries.tolist() == [[[3, 3], [-3, 0]], [[1, 0], [0, 0]]]
    result = decompress(
        with_label_error(compress(rows, codebooks)), codebooks
    ).collect()
    assert colliding_columns_preserved(result) and [
        r.vec_id for r in result if r.restored is None
    ] == [3]
    assert Counter(
        (r.vec_id, r.code, r.error, r.label_error) for r in result
    ) == Counter(
        [(None, b"\0\0", 68, 77), (2, b"\1\1", 9, 77), (3, None, None, 0)]
        + [(4, b"\1\1", 0, 0)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]], ids=["empty", "only nulls"])
def test_handles_input_without_vectors(spark, rows):
    codebooks = train_codebooks(make_vectors_df(spark, rows))
    assert codebooks.sha256 == sha256().hexdigest()
    result = compress(make_vectors_df(spark, rows), codebooks).collect()
    assert [row.code for row in result] == [None] * len(rows)


def test_averages_large_components_exactly_and_raises_on_overflow_or_invalid_input(
    spark,
):
    vectors = [[1, 2], [4, 4], [2**130, -(2**70)], [2**130, -(2**70)], [0, 1], [5, 3]]
    df = make_vectors_df(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    codebooks = train_codebooks(df, parts=1, entries=2)
    expected_centroids, expected = brute_force.product_codes(vectors, 1, 2)
    assert list(map(tuple, codebooks.entries[0])) == expected_centroids[0]
    assert [
        (r.code, r.error) for r in sorted(compress(df, codebooks).collect())
    ] == expected
    for vector, message in [
        ([2**40, 0], "does not fit in 64 bits"),
        ([1, 2, 3], "is longer"),
    ]:
        with pytest.raises(PythonException, match=message):
            compress(make_vectors_df(spark, [(1, vector, 0)]), codebooks).collect()
    with pytest.raises(OnemarkError, match="256 entries"):
        train_codebooks(df, entries=257)


def test_sample_corpus_with_invalid_rows_matches_brute_force(spark, corpus, tmp_path):
    rows = map(dict.values, pq.read_table(f"{corpus}/embeddings.parquet").to_pylist())
    rows = sorted((n, vector, label if n % 9 else None) for n, vector, label in rows)
    invalid_rows = [
        (-n, vector, 1)
        for n, vector in enumerate([None, [None], [nan], [inf], [-inf]], 1)
    ]
    df = table(
        spark,
        invalid_rows + rows[::-1],
        "vec_id long, embedding array<float>, label int",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))

    centroids, codes = brute_force.product_codes(
        [[floor(256 * x) for x in row[1]] for row in rows]
    )
    digest = sha256(",".join(map(str, np.ravel(centroids))).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(rows, codes):
        error_by_label[label] += error
    assert sorted(map(tuple, queries.vector_codes(spark, str(tmp_path)).collect())) == [
        (n, code.hex(), error, error_by_label[label], digest)
        for (n, _, label), (code, error) in zip(rows, codes)
    ]
