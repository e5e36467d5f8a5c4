"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import unique_column_name
from onemark.operators.joins import skew_join


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_column = unique_column_name("_fields", df)
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a key of two non-null integers that identifies documents even with null or reused ids.

    Rows with the same id and text share a key. Unlike a content digest, it spreads duplicate texts
    across partitions. Integer ids keep their sort order; others, such as record ids, are hashed.
    """
    text = F.coalesce(text_column, F.lit(""))
    return {
        "doc": F.coalesce(
            F.col(id_column).try_cast("long"), F.xxhash64(id_column, text)
        ),
        "checksum": F.crc32(text.cast("binary")),
    }


def left_join_as_struct(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `lookup_df`, which must have one row per key, as a single struct column.

    `join_keys` maps each key column of `lookup_df` to an expression over `df`. Returns the joined
    DataFrame and the name of the struct column, which is null for unmatched rows.
    """
    struct_column = unique_column_name("_found", df)
    key_aliases = {
        unique_column_name(f"_key_{column}", df): column for column in join_keys
    }
    value_columns = [column for column in lookup_df.columns if column not in join_keys]
    right = lookup_df.select(*join_keys, F.struct(*value_columns)).toDF(
        *key_aliases, struct_column
    )
    left = df.withColumns(
        {alias: join_keys[column] for alias, column in key_aliases.items()}
    )
    return (
        skew_join(left, right, list(key_aliases), "left").drop(*key_aliases),
        struct_column,
    )


def deduplicate_for_keys(
    df: DataFrame, join_keys: Mapping[str, Column], keys_df: DataFrame
) -> DataFrame:
    """Keep one row per key that appears in `keys_df`. See `left_join_as_struct` for `join_keys`."""
    key_aliases = {
        unique_column_name(f"_key_{column}", df): column for column in join_keys
    }
    keyed_df = df.withColumns(
        {alias: join_keys[column] for alias, column in key_aliases.items()}
    )
    matched_df = keyed_df.join(
        keys_df.select(*join_keys).toDF(*key_aliases), list(key_aliases), "left_semi"
    )
    return matched_df.dropDuplicates(list(key_aliases)).drop(*key_aliases)
