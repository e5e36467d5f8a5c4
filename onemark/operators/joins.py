"""Skew-tolerant joins and per-key aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns, unique_column_name

# Keep this small: every map task sends a hot key's salts to a single reducer. Adaptive query
# execution (AQE) further splits any salted partition that is still large.
SALTS = 512
# Maximum number of 64-bit words, one per row, that `bloom_filter_by_hash` broadcasts.
BITMAP_WORDS = 2**20


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. Joining rows to per-key aggregates breaks the first
    condition, so a hot key would end up in one task. Adding a temporary hash column to the join
    keys forces a separate shuffle on each side. A side that is small enough is still broadcast.

    Only inner joins can be split on the right; for the others, reduce `right` to one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(keys)
    hash_col = unique_column_name("_route", left, right)
    left = left.withColumn(hash_col, key_hash)
    right = right.withColumn(hash_col, key_hash)
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    where: Column | None = None,
    spread_by: str = "row_id",
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join instead of a window.

    Rows are salted by `spread_by`, a column that varies within a group. Aggregates are replicated
    only for the salts present in a group, so a hot key is joined by many tasks while the cost for
    a small group is bounded by its row count. Drops groups that have a null key or that fail
    `where`, a condition on aggregates.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), SALTS))
    groups = (
        salted.groupBy(*keys)
        .agg(
            *alias_columns(aggregates),
            F.collect_set("_salt").alias("_salts"),
            (F.lit(True) if where is None else where).alias("_wanted"),
        )
        .where("_wanted")
        .select(*keys, *aggregates, F.explode("_salts").alias("_salt"))
    )
    return salted.join(groups, [*keys, "_salt"]).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all its columns. Nulls never match."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`, the complement of `semi_join`."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_anti").select(
        df.columns
    )


def bloom_filter_by_hash(
    df: DataFrame, hashes_df: DataFrame, hash_col: str
) -> DataFrame:
    """Keep the rows whose hash may be in `hashes_df`, without shuffling `df`.

    Both DataFrames must have a 64-bit hash in `hash_col`. `hashes_df` is broadcast as a bitmap of
    at most `BITMAP_WORDS` rows. The false positive rate increases as the bitmap fills up.
    """
    return _apply_bitmap_filter(df, hashes_df, F.col(hash_col))


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like `bloom_filter_by_hash` on the columns of `keys_df`. May keep false positives."""
    return _apply_bitmap_filter(df, keys_df, _key_hash(keys_df.columns))


def selective_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run `semi_join` after a Bloom filter, to reduce the shuffle when few rows match."""
    return semi_join(bloom_filter_by_keys(df, keys_df), keys_df)


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join parents to children, tolerating skew in the number of children per parent.

    AQE cannot split the right side of a left join, so childless parents get a placeholder child
    with null columns, which allows an inner join instead.
    """
    all_keys = stack([parents.select(on), children.select(on, F.lit(1).alias("child"))])
    placeholders = (
        all_keys.groupBy(on).agg(F.count("child").alias("found")).where("found = 0")
    )
    joined = skew_join(parents, stack([children, placeholders.select(on)]), on)
    return stack([joined, parents.where(F.isnull(on))])


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def select_as(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Select a single column under an alias, typically to match a join key."""
    return df.select(F.col(column).alias(alias))


def count_by(df: DataFrame, keys: str | Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key in `count_col`."""
    return df.groupBy(keys).agg(F.count("*").alias(count_col))


def row_count_difference(df: DataFrame, other_df: DataFrame) -> int:
    """Return the row count of `df` minus that of `other_df`, computed in one job."""
    signs = df.select(F.lit(1).alias("sign")).union(other_df.select(F.lit(-1)))
    return signs.agg(F.sum("sign")).first()[0] or 0


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls first), using map-side aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal numbers of different widths get the same hash.
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def _apply_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key_hash: Column
) -> DataFrame:
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.withColumn(word_col, word_index).join(F.broadcast(bitmap), word_col)
    return joined.where(F.col(bits_col).bitwiseAND(bit_mask) != 0).drop(
        word_col, bits_col
    )
