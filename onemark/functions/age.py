"""Sort keys that determine which point survives deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_sort_key(
    *payload_cols: Column | str, stored_as: Column | str = "row_id"
) -> Column:
    """Return a struct that sorts points oldest first, by creation time, `objectid` and row ID.

    Spark sorts nulls first, so the leading flag is needed to rank undated points after dated ones.
    `stored_as` is a unique tiebreaker, so `payload_cols` do not affect the order.
    """
    is_undated = F.isnull("created_date").alias("undated")
    return F.struct(is_undated, "created_date", "objectid", stored_as, *payload_cols)


def min_age_sort_key(*payload_cols: Column | str) -> Column:
    """Return the `age_sort_key` of a group's oldest point. Allows map-side partial aggregation."""
    return F.min(age_sort_key(*payload_cols))
