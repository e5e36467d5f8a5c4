"""Reports on version history.

An edit closes a record's current row and inserts a new one, while a delete only closes it. A
repeated id or name in the stored table therefore usually indicates history, not a duplicate.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.audit.duplicates import SUMMARY
from onemark.functions.age import min_age_sort_key
from onemark.functions.labels import explode_matching_labels
from onemark.functions.names import has_key, key_display_columns, report_key
from onemark.functions.validity import is_valid_at, is_current
from onemark.operators.joins import select_as, count_by, last_per_key, skew_join, stack
from onemark.operators.ordered import with_nearest, with_neighbours

TRACKED_COLUMNS = ("projeto", "nome_ponto", "local_ponto", "tipo_ponto")

# Sort key for the versions of a record.
VERSION_ORDER = ["gdb_from_date", "row_id"]


def record_versions(history: DataFrame, objectid: int | None) -> DataFrame:
    """Return all versions of a point record, with the `SUMMARY` columns and `is_current`."""
    versions = history.where(F.col("objectid") == objectid)
    return versions.select(*SUMMARY, is_current().alias("is_current"))


def find_most_edited_record(history: DataFrame) -> int | None:
    """Return the `objectid` with the most versions (lowest on ties), or None if there is none."""
    top_row = (
        count_by(history, "objectid", "rows")
        .orderBy(F.desc("rows"), "objectid")
        .first()
    )
    return top_row["objectid"] if top_row else None


def classify_repeats(history: DataFrame) -> DataFrame:
    """Classify each repeated report key as a true `duplicate` or version `history`."""
    current_id_count = F.count_distinct(F.when(is_current(), F.col("globalid")))
    return (
        history.where(has_key())
        .withColumns(report_key())
        .groupBy(key_display_columns())
        .agg(F.count("*").alias("stored_rows"), current_id_count.alias("current_ids"))
        .where(F.col("stored_rows") > 1)
        .withColumn(
            "kind", F.when(F.col("current_ids") > 1, "duplicate").otherwise("history")
        )
    )


def repeated_globalids(history: DataFrame) -> DataFrame:
    """Classify repeated ids and flag those where keeping only the first row loses current data."""
    record_stats = (
        history.dropna(subset="globalid")
        .groupBy("globalid", "objectid")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_current()).alias("current"),
            min_age_sort_key(is_current().alias("is_current")).alias("first"),
        )
    )
    current_count = F.sum("current")
    first_row = F.min("first")
    kind = (
        F.when(current_count == 0, "deleted")
        .when(current_count == 1, "history")
        .when(F.count_if(F.col("current") > 0) == 1, "copies")
        .otherwise("shared_id")
    )
    return (
        record_stats.groupBy("globalid")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.count("*").alias("records"),
            current_count.alias("current_rows"),
            kind.alias("kind"),
            first_row["row_id"].alias("first_row_id"),
            (~first_row["is_current"] & (current_count > 0)).alias(
                "purge_loses_current"
            ),
        )
        .where(F.col("stored_rows") > 1)
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each record's version valid at `timestamp`, taking the latest if versions overlap."""
    return last_per_key(
        history.where(is_valid_at(timestamp)), ["objectid"], VERSION_ORDER
    )


def points_as_of(
    point_history: DataFrame, occupation_history: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the points with their names and occupation counts as of `timestamp`."""
    version_cols = ["objectid", "gdb_to_date", *VERSION_ORDER]
    output_cols = ["globalid", "projeto", "nome_ponto", "created_date"]
    points = as_of(point_history.select(*version_cols, *output_cols), timestamp)
    occupations = as_of(
        occupation_history.select(*version_cols, "parentglobalid"), timestamp
    )
    points_with_counts = _with_child_count(
        points, occupations, "parentglobalid", "occupations"
    )
    return points_with_counts.select("objectid", "row_id", *output_cols, "occupations")


def deleted_points(history: DataFrame, occupations: DataFrame) -> DataFrame:
    """Return the last version of each record that has no current row.

    Includes the number of occupations still referencing its id and whether a current point uses it.
    """
    output_cols = ["objectid", "globalid", "projeto", "nome_ponto"]
    versions = history.select(
        *output_cols, *VERSION_ORDER, "gdb_to_date", is_current().alias("current")
    )
    latest_versions = last_per_key(versions, ["objectid"], ["current", *VERSION_ORDER])
    deleted = latest_versions.where(~F.col("current"))
    deleted = _with_child_count(
        deleted, occupations, "parentglobalid", "occupations_left"
    )
    deleted = _with_child_count(
        deleted, versions.where("current"), "globalid", "holders"
    )
    return deleted.select(
        *output_cols,
        F.col("gdb_to_date").alias("deleted_at"),
        "occupations_left",
        (F.col("holders") > 0).alias("id_still_current"),
    )


def version_changes(
    history: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per changed string column between consecutive versions of a record."""
    dated_versions = history.dropna(subset="gdb_from_date")
    version_pairs = with_neighbours(
        dated_versions, ["objectid"], F.struct(VERSION_ORDER), F.struct(*columns)
    )
    diff_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col("before")[column].alias("old_value"),
            F.col(column).alias("new_value"),
        )
        for column in columns
    ]
    return (
        version_pairs.where(F.isnotnull("before"))
        .select("row_id", "objectid", "gdb_from_date", F.inline(F.array(diff_structs)))
        .where(~F.equal_null("old_value", "new_value"))
        .withColumnRenamed("gdb_from_date", "changed_at")
        .select(
            "row_id", "column_name", "objectid", "changed_at", "old_value", "new_value"
        )
    )


def history_integrity(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Check validity intervals in the given tables and return one row per version and violation.

    Gaps and overlaps are only checked among rows whose own intervals are valid.
    """
    record_key = ["table_name", "objectid"]
    start = F.col("gdb_from_date")
    end = F.col("gdb_to_date")
    versions = stack(
        history.select(
            F.lit(name).alias("table_name"), "row_id", "objectid", start, end
        )
        for name, history in histories.items()
    )
    is_valid_interval = start <= end
    lookup_cols = {
        "end": F.when(is_valid_interval, end),
        "current": F.when(is_current(), True),
    }
    annotated = with_nearest(
        versions, record_key, F.struct(start, end, "row_id"), lookup_cols
    )
    violation = explode_matching_labels(
        several_current=is_current() & F.coalesce("current_before", "current_after"),
        missing_date=start.isNull() | end.isNull(),
        reversed=end < start,
        gap=is_valid_interval & (start > F.col("end_before")),
        overlap=is_valid_interval & (start < F.col("end_before")),
    )
    return annotated.select(
        "table_name", "row_id", violation.alias("problem"), "objectid"
    )


def _with_child_count(
    points: DataFrame, children: DataFrame, key_col: str, count_col: str
) -> DataFrame:
    counts = count_by(select_as(children, key_col, "globalid"), "globalid", count_col)
    return skew_join(points, counts, "globalid", "left").fillna(0, count_col)
