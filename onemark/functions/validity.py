"""Validity intervals of row versions. Timestamps are wall-clock values with no time zone."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.schemas import check_schema

# Sentinel end date: a version ending at any time on this day is still current.
OPEN_END = date(9999, 12, 31)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, unaffected by the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("interval second").cast("long")


def is_current(valid_to: str = "gdb_to_date") -> Column:
    """Check whether the version is current. Never null: a null end date evaluates to false."""
    # Unlike a null-safe comparison, this predicate is pushed down to the scan as a range filter.
    end = F.col(valid_to)
    return end.isNotNull() & (
        end.cast("date") == F.lit(OPEN_END.isoformat()).cast("date")
    )


def is_valid_at(as_of: datetime) -> Column:
    """Check whether the version was valid at `as_of`. Never true if either date is null."""
    return (F.col("gdb_from_date") <= timestamp_literal(as_of)) & (
        F.col("gdb_to_date") > timestamp_literal(as_of)
    )


def current_view(history: DataFrame, valid_to: str = "gdb_to_date") -> DataFrame:
    """Return the current rows of any table with a valid-to column."""
    return check_schema(history, {valid_to: "timestamp_ntz"}, "history").where(
        is_current(valid_to)
    )
