"""Sketch-based estimates for sizing a repair, with far less shuffling than exact aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onemark.functions.age import min_age_sort_key
from onemark.functions.names import KEY, with_match_key
from onemark.functions.validity import seconds_between
from onemark.operators.joins import (
    count_by,
    shuffle_partitions,
    stack,
    with_group_aggregates,
)

# 2**15 registers give a standard error of about 0.6%. Small sets are kept sparse and near exact.
SKETCH_BITS = 15
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_distinct_counts(points: DataFrame) -> DataFrame:
    """Count keyed points and estimate their distinct keys and ids, per project and in total.

    The total row has a null project and is computed by merging the per-project HLL sketches.
    """
    id_hash = F.when(F.isnotnull("globalid"), F.xxhash64("globalid"))
    sketch_inputs = {"approx_keys": F.xxhash64(*KEY), "approx_ids": id_hash}
    project_sketches = (
        with_match_key(points)
        .groupBy(F.col("project_key").alias("projeto"))
        .agg(
            F.count("*").alias("points"),
            *[
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    total = project_sketches.agg(
        F.zeroifnull(F.sum("points")).alias("points"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    return stack([project_sketches, total]).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def estimate_duplicate_delay(points: DataFrame) -> DataFrame:
    """Estimate yearly quantiles of the delay between a point's creation and its duplicates."""
    dated_points = with_match_key(points).dropna(subset="created_date")
    delay = seconds_between(F.col("original.created_date"), F.col("created_date"))
    quantiles = F.percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_group_aggregates(
            dated_points, KEY, {"original": min_age_sort_key()}, where=F.count("*") > 1
        )
        .where(F.col("row_id") != F.col("original.row_id"))
        .groupBy(F.year("created_date").cast("long").alias("created_year"))
        .agg(
            F.count("*").alias("duplicates"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_parents(occupations: DataFrame, min_support: float) -> DataFrame:
    """Return the parents referenced by at least a `min_support` fraction of linked occupations.

    A frequent-items sketch finds candidates with no shuffle and no false negatives. There are at
    most 2 / `min_support` of them, which bounds the broadcast. Only those are counted individually.
    """
    parents = occupations.select("parentglobalid").dropna()
    # Per-task sketches are merged on one node, so the partition count must not grow with the input.
    sketch = parents.coalesce(shuffle_partitions(parents)).freqItems(
        ["parentglobalid"], min_support / 2
    )
    candidates = sketch.select(
        F.explode("parentglobalid_freqItems").alias("parentglobalid")
    )
    flagged_parents = parents.join(
        F.broadcast(candidates.withColumn("candidate", F.col("parentglobalid"))),
        "parentglobalid",
        "left",
    )
    counts = count_by(flagged_parents, "candidate", "rows").toDF(
        "parentglobalid", "approx_occupations"
    )
    total = F.sum("approx_occupations").over(Window.partitionBy())
    return (
        counts.withColumn("total_occupations", total)
        .dropna()
        .where(F.col("approx_occupations") / F.col("total_occupations") >= min_support)
    )
