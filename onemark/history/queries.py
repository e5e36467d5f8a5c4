"""Query entry points for history reports and jobs. The input directory is never modified."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from onemark.history import backlog, export, ingest, merges, versions
from onemark.history.superseding import list_versions
from onemark.schemas import POINT
from onemark.sources.exports import parse_lines
from onemark.sources.register import Register
from onemark.sources.workspace import new_scratch_path


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current point versions, the input to every report and repair."""
    return Register.open(spark, data_dir).points.select(
        "row_id", *POINT, "gdb_from_date"
    )


def record_versions(
    spark: SparkSession, data_dir: str, objectid: int | None = None
) -> DataFrame:
    """Return all versions of a point record, defaulting to the record with the most versions."""
    history = Register.open(spark, data_dir).point_history
    if objectid is None:
        objectid = versions.find_most_edited_record(history)
    return versions.record_versions(history, objectid)


def classify_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify repeated point names as true duplicates or version history."""
    return versions.classify_repeats(Register.open(spark, data_dir).point_history)


def repeated_globalids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify repeated ids and flag those where deduplication would drop the current row."""
    return versions.repeated_globalids(Register.open(spark, data_dir).point_history)


def points_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the points with their names and occupation counts as of `moment`."""
    register = Register.open(spark, data_dir)
    return versions.points_as_of(
        register.point_history, register.occupation_history, moment
    )


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes, such as renames, between consecutive versions of each point."""
    return versions.version_changes(Register.open(spark, data_dir).point_history)


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both histories for multiple current rows, null or reversed dates, gaps and overlaps."""
    register = Register.open(spark, data_dir)
    histories = {
        "bases": register.point_history,
        "occupations": register.occupation_history,
    }
    return versions.history_integrity(histories)


def deleted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted points with their last known names and remaining occupation counts."""
    register = Register.open(spark, data_dir)
    return versions.deleted_points(register.point_history, register.occupations)


def duplicate_backlog(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 2, 1),
    last_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Return the monthly duplicate backlog, to track whether repairs keep up with new errors."""
    history = Register.open(spark, data_dir).point_history
    return backlog.compute_duplicate_backlog(history, first_month, last_month)


def past_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the log of past repairs from parent changes in the occupation history."""
    return merges.past_merges(Register.open(spark, data_dir))


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the forwarding table that maps retired ids to current points."""
    return merges.publish_forwarding_table(Register.open(spark, data_dir)).table(
        merges.FORWARDING
    )


def reattach_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reattach orphaned occupations using past merges and return each with its status."""
    return merges.reattach_orphans(Register.open(spark, data_dir), commit=True).orphans


def upsert_point_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert field edits into the points (latest edit wins) and return the result."""
    register = Register.open(spark, data_dir)
    return ingest.get_latest_points(
        ingest.ingest(register, edits=register.table("point_edits"))
    )


def ingest_into_register(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Ingest field edits and export lines as new versions and return the point history."""
    register = Register.open(spark, data_dir)
    lines = parse_lines(register.table("export_lines"))
    register = ingest.ingest(
        register, at, edits=register.table("point_edits"), lines=lines
    )
    history = list_versions(register, register.roles.parent_table)
    history = history.withColumnsRenamed({"origin": "source", "origin_id": "source_id"})
    return history.select(
        "source", "source_id", *POINT, "gdb_from_date", "closed_at", "is_current"
    )


def export_net_changes(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Export the net inserts, updates and deletes for a replica last synchronised at `since`."""
    register = Register.open(spark, data_dir)
    output_path = new_scratch_path(spark, "export")
    changes = export.read_exported_changes(
        export.export_changes(register, since, output_path)
    )
    record_col, id_col, *attribute_cols = POINT
    change_cols = ["change", "phase", "old_row_id", "new_row_id"]
    return changes.select(
        "table_name",
        record_col,
        *change_cols,
        id_col,
        "parentglobalid",
        *attribute_cols
    )
