"""Field edits: full-row inserts, updates and deletes that may be late, duplicated or malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATIONS = ("insert", "update", "delete")

# A record's edits are applied in event-time order, regardless of arrival order.
EDIT_ORDER = ["edited_at", "edit_id"]

QUARANTINE = "quarantined_edits"


def rejection_reason() -> Column:
    """Return the reason an edit is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("op"), "missing_op")
        .when(~F.col("op").isin(*OPERATIONS), "unknown_op")
        .when(F.isnull("objectid"), "missing_objectid")
        .when(F.isnull("edited_at"), "missing_edited_at")
    )


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return valid edits without deduplicating them. Also supports streaming DataFrames."""
    return edits.where(rejection_reason().isNull())


def filter_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return invalid edits with their rejection `reason`, deduplicated by `edit_id`."""
    rejected = edits.withColumn("reason", rejection_reason()).where(
        F.isnotnull("reason")
    )
    return rejected.dropDuplicates(["edit_id"])
