"""Physical row identifiers for tables without a unique key.

A locator is a row's file path and its index in that file. It is valid as long as the file exists,
so locators in a published snapshot are permanent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import stack
from onemark.operators.ordered import rank_rows
from onemark.schemas import PHOTO, PHOTO_KINDS
from onemark.sources.register import Register


def with_locator(df: DataFrame) -> DataFrame:
    """Add a `locator` column. `df` must be read directly from Parquet files."""
    locator = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    return df.withColumn("locator", locator)


def read_row_by_locator(df: DataFrame, locator: str) -> DataFrame:
    """Return the row identified by `locator`, scanning only its file."""
    file_path, _, row_index = locator.rpartition("#")
    in_file = F.col("_metadata.file_path") == file_path
    return df.where(in_file & (F.col("_metadata.row_index") == int(row_index)))


def publish_photos(register: Register, files: int) -> Register:
    """Publish each photo table as roughly `files` files, making its locators stable."""
    draft = register.draft()
    table_names = [f"photos_{kind}" for kind in PHOTO_KINDS]
    draft.write_all(
        {name: register.table(name).repartition(files) for name in table_names}
    )
    return register.at(draft.publish())


def locate_photos(register: Register) -> DataFrame:
    """Return every stored photo row with its locator and row number among exact duplicates."""
    photos = stack(
        with_locator(register.table(f"photos_{kind}")).withColumn("kind", F.lit(kind))
        for kind in PHOTO_KINDS
    )
    return rank_rows(photos, ["kind", *PHOTO], F.col("locator")).select(
        "kind",
        *PHOTO,
        F.col("position").alias("copy_number"),
        F.col("group_size").alias("copies"),
        "locator",
    )
