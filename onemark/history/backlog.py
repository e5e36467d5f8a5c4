"""Duplicate counts for the register as of the start of each month.

A version is often valid for years. Its valid months are encoded as a bitmask rather than exploded
into one row per month, so only about one row per record is shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import KEY, match_key
from onemark.operators.joins import stack

# Number of months per bitmask; longer periods are split into multiple blocks.
_MONTHS_PER_BLOCK = 60


def compute_duplicate_backlog(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count records, duplicate groups and surplus records at 00:00 on the first of each month."""
    first_index, last_index = (
        day.year * 12 + day.month for day in (first_month, last_month)
    )
    num_months = last_index - first_index + 1
    masks = _with_month_masks(history.withColumns(match_key()), first_index, num_months)

    def count_records_per_month(df: DataFrame, keys: list[str]) -> DataFrame:
        records = df.groupBy(*keys, "block", "objectid").agg(
            F.bit_or("mask").alias("mask")
        )
        bit_sums = ", ".join(
            f"sum(getbit(mask, {bit}))" for bit in range(_MONTHS_PER_BLOCK)
        )
        return records.groupBy(*keys, "block").agg(
            F.expr(f"array({bit_sums})").alias("counts")
        )

    def explode_months(blocks: DataFrame) -> DataFrame:
        counts = blocks.select("block", F.posexplode("counts").alias("bit", "records"))
        return counts.withColumn(
            "month", F.col("block") * _MONTHS_PER_BLOCK + F.col("bit")
        )

    point_counts = explode_months(count_records_per_month(masks, [])).selectExpr(
        "month", "records AS points"
    )
    groups = count_records_per_month(masks.dropna(subset=KEY), KEY).where(
        F.array_max("counts") > 1
    )
    duplicate_counts = (
        explode_months(groups)
        .where(F.col("records") > 1)
        .select("month", F.lit(1), F.col("records") - 1)
        .toDF("month", "duplicate_groups", "surplus")
    )
    calendar = history.sparkSession.range(num_months, numPartitions=1).toDF("month")
    as_of = F.add_months(F.lit(first_month.replace(day=1)), F.col("month").cast("int"))
    metrics = ["points", "duplicate_groups", "surplus"]
    return (
        stack([calendar, point_counts, duplicate_counts])
        .where(F.col("month") < num_months)
        .groupBy(as_of.alias("as_of"))
        .agg(*[F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics])
    )


def _with_month_masks(
    history: DataFrame, first_index: int, num_months: int
) -> DataFrame:
    """Return one row per version and month `block`, with `mask` bit i set if valid in month i."""

    def ceil_month_offset(column: str) -> Column:
        offset = F.year(column) * 12 + F.month(column) - first_index
        is_after_month_start = F.col(column) > F.trunc(column, "month").cast(
            "timestamp_ntz"
        )
        return F.least(
            F.greatest(offset + is_after_month_start.cast("int"), F.lit(0)),
            F.lit(num_months),
        )

    def build_month_bit_sql(column: str) -> str:
        return f"shiftleft(1L, least(greatest({column} - block * {_MONTHS_PER_BLOCK}, 0), {_MONTHS_PER_BLOCK}))"

    start = ceil_month_offset("gdb_from_date")
    end = ceil_month_offset("gdb_to_date")
    blocks = F.expr(
        f"sequence(int(start div {_MONTHS_PER_BLOCK}), int((stop - 1) div {_MONTHS_PER_BLOCK}))"
    )
    return (
        history.dropna(subset=["gdb_from_date", "gdb_to_date"])
        .withColumns({"start": start, "stop": end})
        .where(F.col("start") < F.col("stop"))
        .withColumn("block", F.explode(blocks))
        .withColumn(
            "mask",
            F.expr(f"{build_month_bit_sql('stop')} - {build_month_bit_sql('start')}"),
        )
    )
