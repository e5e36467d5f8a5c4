"""Storage jobs exposed as queries over a read-only directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from onemark.sources.locators import locate_photos, publish_photos
from onemark.sources.register import Register


def row_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the photo tables and give every row a unique locator, including exact duplicates."""
    num_files = max(2, spark.sparkContext.defaultParallelism)
    return locate_photos(
        publish_photos(Register.open(spark, data_dir), num_files).reopen()
    )
