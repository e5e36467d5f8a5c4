"""Generate candidate pairs within blocks of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import count_by, bloom_filter_by_keys, skew_join
from onemark.sources.workspace import materialize

TILE_ROWS = 256


def pairs_in_small_blocks(df: DataFrame, details: DataFrame) -> DataFrame:
    """Self-join on `block`, returning the `detail` of each paired `item` as `a` and `b`.

    Includes self-pairs. Details are shuffled by block only once, but one task pairs a whole block.
    """
    partitioned = (
        _with_details(df, details).select("block", "item").repartition("block")
    )
    pairs = (
        partitioned.toDF("block", "a")
        .hint("merge")
        .join(partitioned.toDF("block", "b"), "block")
    )
    return pairs.select("a", "b")


def pairs_across_groups(df: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Return each `item` pair (`a`, `b`) with the same `block` and a different `group` once.

    Blocks are hash-partitioned by item into tiles, so a large block is paired by many tasks. The
    largest group is never joined to itself, so it costs only its size times the block's other rows.

    For wide items, pass ids as `item` and a `details` table with one `detail` per `item`. The pairs
    then contain those details, which are joined only after tiles are assigned.
    """
    block_stats = (
        count_by(df, ["block", "group"], "rows")
        .groupBy("block")
        .agg(
            F.max(F.struct("rows", "group"))["group"].alias("largest"),
            F.ceil(F.sum("rows") / TILE_ROWS).alias("tiles"),
            F.count("*").alias("groups"),
        )
        .where(F.col("groups") > 1)
    )
    is_largest = F.col("group") == F.col("largest")
    tile = F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
    tiled = skew_join(df, block_stats, "block").select(
        "block", "tiles", tile, is_largest.alias("is_largest"), "group", "item"
    )
    if details is not None:
        tiled = _with_details(materialize(tiled, "tiles"), details)
    sort_key = F.struct("is_largest", "group")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated = tiled.where(~F.col("is_largest")).select(
        "block", all_tiles, sort_key, "item"
    )
    partitioned = tiled.select("block", "tile", sort_key, "item")
    pairs = replicated.toDF("block", "tile", "first", "a").join(
        partitioned.toDF("block", "tile", "second", "b"), ["block", "tile"]
    )
    return pairs.where(F.col("first") < F.col("second")).select("a", "b")


def _with_details(df: DataFrame, details: DataFrame) -> DataFrame:
    prefiltered = bloom_filter_by_keys(details, df.select("item"))
    return (
        skew_join(df, prefiltered, "item")
        .withColumn("item", F.col("detail"))
        .drop("detail")
    )
