"""Tests for approximate aggregations and sampling, checked against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from onemark.audit.duplicates import review_sample
from onemark.audit.estimates import (
    QUANTILES,
    find_frequent_parents,
    estimate_distinct_counts,
)
from tests.brute_force import age, current, group_rows, key
from tests.tables import point, values

every_dataset = pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])


@every_dataset
@pytest.mark.parametrize("query", ["approx_duplicate_load"])
def test_distinct_estimates_are_within_tolerance(rows, datasets, dataset):
    points = list(filter(key, current(datasets[dataset])))
    points_by_project = {**group_rows(points, lambda p: key(p)[0]), None: points}
    assert Counter(row.projeto for row in rows) == Counter(list(points_by_project))
    for row in rows:
        members = points_by_project[row.projeto]
        ids = {p["globalid"] for p in members} - {None}
        assert row.points == len(members)
        assert row.approx_keys == pytest.approx(
            len(set(map(key, members))), rel=0.03, abs=2
        )
        assert row.approx_ids == pytest.approx(len(ids), rel=0.03, abs=2)


def test_distinct_estimates_are_within_tolerance_with_dense_sketches(spark):
    columns = [
        (F.col("id") % modulus).cast("string") for modulus in (3, 300_000, 450_000)
    ]
    points = (
        spark.range(600_000).select(columns).toDF("projeto", "nome_ponto", "globalid")
    )
    for row in estimate_distinct_counts(points).collect():
        assert row.approx_keys == pytest.approx(row.points * 0.5, rel=0.03)
        assert row.approx_ids == pytest.approx(row.points * 0.75, rel=0.03)


@every_dataset
@pytest.mark.parametrize("query", ["approx_duplicate_delay"])
def test_duplicate_delay_quantiles_are_within_rank_tolerance(rows, datasets, dataset):
    groups = group_rows(sorted(current(datasets[dataset]), key=age), key).values()
    delays = [
        (created.year, (created - oldest["created_date"]) // timedelta(seconds=1))
        for oldest, *duplicates in groups
        for created in filter(
            None, (duplicate["created_date"] for duplicate in duplicates)
        )
    ]
    assert {row.created_year: row.duplicates for row in rows} == Counter(
        y for y, _ in delays
    )
    for row in rows:
        ordered = sorted(delay for year, delay in delays if year == row.created_year)
        tolerance = 0.005 * len(ordered) + 1
        for column, quantile in QUANTILES.items():
            first = bisect_left(ordered, row[column]) + 1
            last = bisect_right(ordered, row[column])
            assert first <= last
            assert first - tolerance <= quantile * len(ordered) <= last + tolerance


@every_dataset
@pytest.mark.parametrize("query", ["approx_busy_points"])
def test_frequent_parents_match_exact_counts(rows, datasets, dataset):
    occupations = current(datasets[dataset], "occupations_history")
    counts = Counter(
        o["parentglobalid"] for o in occupations if o["parentglobalid"] is not None
    )
    total = counts.total()
    expected = [(parent, n, total) for parent, n in counts.items() if n * 1000 >= total]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_finds_parent_at_frequency_threshold_among_rare_parents(spark):
    parent = F.when(F.col("id") % 1000 == 0, "busy").otherwise(
        F.col("id").cast("string")
    )
    occupations = spark.range(50_000).select(parent.alias("parentglobalid"))
    assert values(find_frequent_parents(occupations, 0.001)) == Counter(
        [("busy", 50, 50_000)]
    )


@every_dataset
@pytest.mark.parametrize("query", ["review_sample"])
def test_sample_sizes(rows, datasets, dataset):
    groups = group_rows(current(datasets[dataset]), key)
    sizes = {
        group_key: len(group) for group_key, group in groups.items() if len(group) > 1
    }
    group_counts = Counter(project for project, _ in sizes)
    assert sorted(row[:3] for row in rows) == sorted(
        (project, draw + 1, n)
        for project, n in group_counts.items()
        for draw in range(min(n, 5))
    )
    sampled = {(row.projeto, row.nome_ponto): row.members for row in rows}
    assert len(sampled) == len(rows) and sampled.items() <= sizes.items()


def test_sample_is_uniform_and_deterministic_per_seed(register):
    names = ["small"] * 2 + ["medium"] * 3 + ["large"] * 9
    points = register(
        [point(None, 1, name, str(n)) for n in range(600) for name in names]
    ).points
    sample = values(review_sample(points, size=1, seed=7))
    assert sample == values(review_sample(points.repartition(5), size=1, seed=7))
    assert sample != values(review_sample(points, size=1, seed=8))
    for count in Counter(row[3] for row in sample).values():
        assert count == pytest.approx(200, abs=45)
