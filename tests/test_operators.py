"""Tests for the generic operators: correctness and distribution of hot keys across tasks."""

import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onemark.operators.graph import connected_components, resolve_chains
from onemark.operators.joins import (
    count_by,
    bloom_filter_by_hash,
    skew_join,
    left_join_children,
)
from onemark.operators.ordered import (
    SLICE_ROWS_SETTING,
    concat_ordered_text,
    rank_rows,
    with_nearest,
    with_neighbours,
    with_running_aggregates,
)
from onemark.operators.parallel import run_concurrently
from onemark.sources.workspace import materialize
from tests.brute_force import components
from tests.tables import make_df, values


@pytest.fixture(scope="module")
def groups():
    """Ordered, mostly null values for a hot key, a null key and several small groups."""
    rng = random.Random(1)
    sizes = {"hot": 600, None: 150, **{f"g{n}": n for n in range(1, 12)}}
    return {
        group: [f"v{index}" if rng.random() < 0.04 else None for index in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    rows = [
        (group, *entry) for group, texts in groups.items() for entry in enumerate(texts)
    ]
    random.Random(2).shuffle(rows)
    return materialize(make_df(spark, rows, "g string, place long, v string"), "rows")


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, configure):
    configure({SLICE_ROWS_SETTING: "5" if request.param == "sliced" else "1000000"})


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins and lower the AQE skew thresholds to split a few thousand rows."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    return spark.range(0, 20_000, numPartitions=8).withColumn("k", key)


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_ranks_rows_within_each_group(grouped_rows, groups, slicing):
    ranked_df = rank_rows(grouped_rows, ["g"], F.col("place"))
    assert values(
        ranked_df, "g", "place", "position", "group_size", "first"
    ) == Counter(
        (group, index, index + 1, len(texts), 0)
        for group, texts in groups.items()
        for index in range(len(texts))
    )


def test_ranks_rows_globally_without_partition_keys(grouped_rows, slicing):
    ranked_rows = rank_rows(grouped_rows, [], F.struct("place", "g")).collect()
    ranked_rows.sort(key=lambda row: (row.place, row.g or ""))
    assert [row.position for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))


def test_neighbours_skip_nulls_across_slices(grouped_rows, groups, slicing):
    def first_non_null(texts):
        return next(filter(None, texts), None)

    result_df = with_neighbours(grouped_rows, ["g"], F.col("place"), F.col("v"))
    assert values(result_df, "g", "place", "before", "after") == Counter(
        (
            group,
            index,
            first_non_null(reversed(texts[:index])),
            first_non_null(texts[index + 1 :]),
        )
        for group, texts in groups.items()
        for index in range(len(texts))
    )


def test_with_nearest_resolves_each_column_independently(grouped_rows, groups, slicing):
    order_col = F.col("place")
    value_cols = {"start": F.when(order_col == 0, order_col), "row": order_col}
    result_df = with_nearest(grouped_rows, ["g"], order_col, value_cols)
    assert values(
        result_df, "g", "place", "start_before", "start_after", "row_after"
    ) == Counter(
        (group, n, 0 if n else None, None, n + 1 if n + 1 < len(texts) else None)
        for group, texts in groups.items()
        for n in range(len(texts))
    )


def test_running_aggregates_accumulate_across_slices(grouped_rows, groups, slicing):
    aggregates = {"sum": (F.sum, F.col("place")), "last": (F.max, F.col("v"))}
    result_df = with_running_aggregates(grouped_rows, ["g"], F.col("place"), aggregates)
    assert values(result_df, "g", "place", "sum_before", "last_before") == Counter(
        (
            group,
            n,
            sum(range(n)) if n else None,
            max(filter(None, texts[:n]), default=None),
        )
        for group, texts in groups.items()
        for n in range(len(texts))
    )


def test_text_concatenation_preserves_order(grouped_rows, groups, slicing):
    result_df = concat_ordered_text(
        grouped_rows, ["g"], F.col("place"), F.col("place").cast("string"), "-"
    )
    assert dict(result_df.collect()) == {
        group: "-".join(map(str, range(len(texts)))) for group, texts in groups.items()
    }


def test_rank_rows_splits_hot_key_across_partitions(skewed, configure):
    configure(
        {
            SLICE_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert largest_partition_share(rank_rows(skewed, ["k"], F.col("id"))) < 0.4


def test_skew_join_splits_hot_key_across_partitions(skewed, no_broadcast):
    counts_df = count_by(skewed, "k", "rows")
    assert largest_partition_share(skewed.join(counts_df, "k")) > 0.9
    assert largest_partition_share(skew_join(skewed, counts_df, "k")) < 0.4


def test_left_join_children_splits_hot_key_across_partitions(
    spark, skewed, no_broadcast
):
    joined_df = left_join_children(spark.range(2_000).toDF("k"), skewed, "k")
    assert largest_partition_share(joined_df) < 0.4
    assert values(joined_df) == values(
        spark.range(2_000).toDF("k").join(skewed, "k", "left")
    )


def test_skew_join_matches_int_to_long_keys_but_not_nulls(spark):
    left = make_df(spark, [(1,), (None,)], "k int")
    right = make_df(spark, [(1, "one"), (None, "none")], "k long, name string")
    assert values(skew_join(left, right, "k", "left")) == Counter(
        [(1, "one"), (None, None)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumns(
        {"hash": F.xxhash64("id"), "_word": F.lit("mine")}
    )
    filtered_df = bloom_filter_by_hash(df, df.where("id % 10 = 0"), "hash")
    ids = {row.id for row in filtered_df.collect()}
    assert filtered_df.columns == df.columns
    assert ids >= set(range(0, 20_000, 10)) and len(ids) < 2_010


NODES = st.integers(0, 30)


@given(st.lists(st.tuples(NODES, NODES), max_size=40))
@example([(n, n + 1) for n in range(200)])
def test_connected_components_match_brute_force(spark, edges):
    labels = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    nodes = {node for edge in edges for node in edge}
    actual = {
        n: {m for m in nodes if labels.get(m, m) == labels.get(n, n)} for n in nodes
    }
    assert actual == components(nodes, edges)


@given(st.dictionaries(NODES, NODES))
@example(
    {**{n: n + 1 for n in range(70)}, 100: 101, 101: 102, 102: 103, 103: 101, 200: 200}
)
def test_resolve_chains_matches_sequential_traversal(spark, pointers):
    def follow_chain(node):
        for hops in range(1, len(pointers) + 1):
            node = pointers[node]
            if node not in pointers:
                return node, hops
        return None, None

    result_df = resolve_chains(
        make_df(spark, list(pointers.items()), "node long, target long")
    )
    assert values(result_df) == Counter(
        (node, *follow_chain(node)) for node in pointers
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
