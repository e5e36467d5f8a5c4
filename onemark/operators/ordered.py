"""Skew-tolerant ranking, neighbour lookups, running aggregates and ordered concatenation.

A standard window sends a whole group to one task. These operators first range-partition large
groups into slices, with boundaries sampled by hash. The window runs per slice, and one summary row
per slice propagates counts and neighbours across boundaries. Boundaries affect only parallelism:
results are always exact. If no group is large, there are no boundaries and adaptive query
execution eliminates the extra steps.

Null keys are grouped like any other value. `order_by` must be non-null and unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns
from onemark.operators.joins import shuffle_partitions, stack

SLICE_ROWS_SETTING = "spark.onemark.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000
CUTS_PER_PARTITION = 4
# Limits all broadcasts in this module: the boundaries, and at most two summaries per boundary.
MAX_CUTS = 2**16

_SLICE = ["_group", "_slice"]
# Per direction: column suffix, sort order, and the aggregate that picks a slice's carry-over value.
_SIDES = (("before", F.asc, F.max_by), ("after", F.desc, F.min_by))


def rank_rows(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add each row's 1-based `position`, its `group_size`, and the group's `first` sort key."""
    sliced, split_group_rows = _assign_slices(df, keys, order_by)
    group_window = Window.partitionBy("_group")
    slice_window = _slice_window()
    summaries = (
        split_group_rows.groupBy(*_SLICE)
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first"))
        .select(
            *_SLICE,
            F.sum("rows")
            .over(_preceding_window(group_window, F.asc("_slice")))
            .alias("_offset"),
            F.sum("rows").over(group_window).alias("_size"),
            F.min("first").over(group_window).alias("_first"),
        )
    )
    slice_exprs = {
        "position": F.row_number().over(slice_window.orderBy("_place")),
        "first": F.first("_place").over(slice_window.orderBy("_place")),
        "group_size": F.count("*").over(slice_window),
    }
    group_exprs = {
        "position": F.col("position") + F.zeroifnull("_offset"),
        "first": F.coalesce("_first", "first"),
        "group_size": F.coalesce("_size", "group_size"),
    }
    return (
        sliced.withColumns(slice_exprs)
        .join(F.broadcast(summaries), _SLICE, "left")
        .withColumns(group_exprs)
        .select(*df.columns, *group_exprs)
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Column, value: Column
) -> DataFrame:
    """Add the nearest non-null `value` in the group `before` and `after` each row.

    For a value that is never null, such as a struct, this is equivalent to `lag` and `lead`.
    A direction that the caller does not use is optimized away.
    """
    result = with_nearest(df, keys, order_by, {"_value": value})
    return result.withColumnsRenamed(
        {"_value_before": "before", "_value_after": "after"}
    )


def with_nearest(
    df: DataFrame, keys: Sequence[str], order_by: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add `<name>_before` and `<name>_after` per value in one shuffle. See `with_neighbours`."""
    sliced, split_group_rows = _assign_slices(
        df.withColumns(dict(values)), keys, order_by
    )
    group_window = Window.partitionBy("_group")
    slice_window = _slice_window()

    def last_non_null(column: str, window: WindowSpec, sort_order: Column) -> Column:
        return F.last(column, ignorenulls=True).over(
            _preceding_window(window, sort_order)
        )

    slice_aggs, carry_exprs, slice_exprs = {}, {}, {}
    for name, (side, sort_fn, boundary_agg) in product(values, _SIDES):
        output_col = f"{name}_{side}"
        slice_aggs[output_col] = boundary_agg(
            name, F.when(F.isnotnull(name), F.col("_place"))
        )
        carry_exprs[f"_carried_{output_col}"] = last_non_null(
            output_col, group_window, sort_fn("_slice")
        )
        slice_exprs[output_col] = last_non_null(name, slice_window, sort_fn("_place"))
    summaries = (
        split_group_rows.groupBy(*_SLICE)
        .agg(*alias_columns(slice_aggs))
        .select(*_SLICE, *alias_columns(carry_exprs))
    )
    group_exprs = {
        output_col: F.coalesce(output_col, f"_carried_{output_col}")
        for output_col in slice_exprs
    }
    return (
        sliced.withColumns(slice_exprs)
        .join(F.broadcast(summaries), _SLICE, "left")
        .select(*df.columns, *alias_columns(group_exprs))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add `<name>_before`, an aggregate over the group's preceding rows, or null if there are none.

    Each aggregate function must be able to merge its own partial results, like `sum`, `min`, `max`.
    """
    sliced, split_group_rows = _assign_slices(df, keys, order_by)
    preceding_slices = _preceding_window(Window.partitionBy("_group"), F.asc("_slice"))
    slice_aggs, carry_exprs, slice_exprs = {}, {}, {}
    for name, (agg_fn, value) in aggregates.items():
        slice_aggs[f"_{name}"] = agg_fn(value)
        carry_exprs[f"_{name}"] = agg_fn(F.col(f"_{name}")).over(preceding_slices)
        preceding_rows = _preceding_window(_slice_window(), F.asc_nulls_first("_place"))
        slice_exprs[f"{name}_before"] = agg_fn(F.col(f"_{name}")).over(preceding_rows)
    # Seed each slice with an extra leading row that holds the aggregate of all preceding slices.
    seed_rows = (
        split_group_rows.groupBy(*_SLICE)
        .agg(*alias_columns(slice_aggs))
        .select(*_SLICE, *alias_columns(carry_exprs))
    )
    value_rows = sliced.withColumns(
        {f"_{name}": value for name, (_, value) in aggregates.items()}
    )
    return (
        stack([value_rows, seed_rows.withColumn("_slice_hash", F.xxhash64(*_SLICE))])
        .withColumns(slice_exprs)
        .where(F.isnotnull("_place"))
        .select(*df.columns, *slice_exprs)
    )


def concat_ordered_text(
    df: DataFrame, keys: Sequence[str], order_by: Column, text: Column, separator: str
) -> DataFrame:
    """Return one row per group, with the `text` of its rows concatenated in order.

    Slices are sorted and concatenated in parallel, but the result must fit in a single cell. If a
    group may exceed that limit, number its rows with `rank_rows` instead.
    """

    def concat_sorted(sort_col: str, fragment: Column) -> Column:
        fragments = F.sort_array(
            F.collect_list(F.struct(sort_col, fragment.alias("piece")))
        )
        return F.array_join(fragments["piece"], separator).alias("text")

    sliced, _ = _assign_slices(df, keys, order_by)
    slice_texts = sliced.groupBy(*keys, "_slice").agg(concat_sorted("_place", text))
    return slice_texts.groupBy(*keys).agg(concat_sorted("_slice", F.col("text")))


def _slice_window() -> WindowSpec:
    # Lead with the hash so that the sort compares numbers and rarely needs the full keys.
    return Window.partitionBy("_slice_hash", *_SLICE)


def _preceding_window(window: WindowSpec, sort_order: Column) -> WindowSpec:
    return window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their slice index, and the subset of rows whose group was split.

    Boundaries depend only on row values, so they are deterministic across task retries.
    """
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    max_boundaries = min(CUTS_PER_PARTITION * shuffle_partitions(df), MAX_CUTS) - 1

    # Without keys there is a single group. A literal group key would cause nested loop joins.
    group_key = F.struct(*keys) if keys else F.pmod(F.hash(order_by), 1)
    keyed = df.withColumns({"_group": group_key, "_place": order_by})
    sample_hash = F.xxhash64("_group", "_place")
    boundaries = (
        keyed.select("_group", "_place")
        .where(F.pmod(sample_hash, rows_per_slice) == 0)
        .orderBy(sample_hash, "_group", "_place")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
        # A group that is sampled only once is most likely small.
        .where(F.size("_cuts") > 1)
    )
    sliced = keyed.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    # Binary search for the number of boundaries at or before the row.
    for bit in reversed(range(max_boundaries.bit_length())):
        step_expr = (
            f"_slice + if(get(_cuts, _slice + {2**bit - 1}) <= _place, {2**bit}, 0)"
        )
        sliced = sliced.withColumn("_slice", F.expr(step_expr))
    sliced = sliced.withColumn("_slice_hash", F.xxhash64(*_SLICE))
    return sliced.drop("_cuts"), sliced.where(F.isnotnull("_cuts"))
