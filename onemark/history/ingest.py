"""Ingest field edits and export lines into the point history as new versions.

A record takes its state from its latest valid edit, falling back to its latest valid line. That
change is tracked in a separate table, so ingestion is idempotent and tolerates out-of-order
delivery. A stale change cannot restore a deleted point or revert a repair.
"""

from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import OnemarkError
from onemark.functions.validity import OPEN_END, timestamp_literal, is_current
from onemark.history.edits import QUARANTINE, filter_invalid_edits, filter_valid_edits
from onemark.history.journal import MERGED_RECORDS
from onemark.history.superseding import EDIT, EXPORT, ORIGIN, supersede
from onemark.operators.joins import (
    selective_semi_join,
    semi_join,
    anti_join,
    last_per_key,
    skew_join,
    stack,
)
from onemark.operators.parallel import run_concurrently
from onemark.schemas import POINT
from onemark.sources.patches import find_rows
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot
from onemark.sources.workspace import materialize

LATEST_CHANGES = "deciding_changes"
REJECTED_LINES = "refused_lines"

# Export lines have a null `edited_at`, so they sort before all edits.
_ORDER = ["edited_at", "origin_id"]
_OPEN_END_TIMESTAMP = datetime.combine(OPEN_END, time(23, 59, 59))


def ingest(
    register: Register,
    at: datetime | None = None,
    *,
    edits: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> Register:
    """Commit edits, parsed export lines with their `line_id`, or both, as of `at` (default: now).

    A change closes its record's current rows and, unless it is a delete, opens one new version. It
    is a no-op if the record has exactly one current row and the values already match.

    Invalid edits go to `QUARANTINE` and invalid lines to `REJECTED_LINES`, deduplicated and tagged
    with a `reason`. So do new changes to a record removed by a merge (`merged_record`), and lines
    for an existing record with no current row (`deleted_record`).
    """
    incoming = []
    if edits is not None:
        origin_cols = {"origin": F.lit(EDIT), "origin_id": F.col("edit_id")}
        incoming.append(filter_valid_edits(edits).withColumns(origin_cols))
    if lines is not None:
        edit_cols = {
            "op": F.lit("update"),
            "edited_at": F.lit(None).cast("timestamp_ntz"),
        }
        origin_cols = {"origin": F.lit(EXPORT), "origin_id": F.col("line_id")}
        incoming.append(
            lines.where(F.col("status") == "ok").withColumns(edit_cols | origin_cols)
        )
    if not incoming:
        raise OnemarkError("there are neither edits nor lines to ingest")

    incoming = stack(incoming).select(*POINT, "op", "edited_at", *ORIGIN)
    changes = materialize(
        _find_new_changes(register, materialize(incoming, "offered")), "changes"
    )
    latest_changes = materialize(
        _get_latest_changes(changes.where(F.isnull("reason"))), "deciding"
    )
    draft = register.draft()
    change_metadata = latest_changes.select("objectid", "edited_at", *ORIGIN)
    jobs = [
        partial(_write_versions, register, draft, latest_changes, at or datetime.now()),
        partial(register.extend, draft, LATEST_CHANGES, change_metadata),
    ]
    if edits is not None:
        rejected = stack(
            [
                filter_invalid_edits(edits),
                _get_rejected_rows(edits, "edit_id", changes, EDIT),
            ]
        )
        jobs.append(
            partial(_quarantine, register, draft, QUARANTINE, rejected, "edit_id")
        )
    if lines is not None:
        invalid_lines = lines.where(F.col("status") != "ok").withColumn(
            "reason", F.col("status")
        )
        rejected = stack(
            [invalid_lines, _get_rejected_rows(lines, "line_id", changes, EXPORT)]
        )
        jobs.append(
            partial(_quarantine, register, draft, REJECTED_LINES, rejected, "line_id")
        )
    run_concurrently(register.spark, jobs)
    return register.at(draft.publish())


def with_last_edit(register: Register, points: DataFrame) -> DataFrame:
    """Add `last_edit_id`, the ID of each record's latest accepted edit, or null if it has none."""
    latest_edits = _get_latest_changes(register.table(LATEST_CHANGES)).where(
        F.col("origin") == EDIT
    )
    last_edit_ids = latest_edits.select(
        "objectid", F.col("origin_id").alias("last_edit_id")
    )
    return skew_join(points, last_edit_ids, "objectid", "left")


def get_latest_points(register: Register) -> DataFrame:
    """Return the latest current row for each record, with its `last_edit_id`."""
    records = last_per_key(
        register.points.select("row_id", *POINT), ["objectid"], ["row_id"]
    )
    return with_last_edit(register, records).select(*POINT, "last_edit_id")


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["objectid"], _ORDER)


def _find_new_changes(register: Register, incoming: DataFrame) -> DataFrame:
    """Return changes newer than their record's last accepted change, with any rejection `reason`.

    `current_rows` is the record's current row count, or null for a new record. `previous` is its
    latest current row.
    """
    record_ids = incoming.select("objectid")
    history = register.point_history
    latest_row = F.max_by(
        F.struct(history.columns), F.when(is_current(), F.col("row_id"))
    )
    record_states = selective_semi_join(history, record_ids).groupBy("objectid")
    record_states = record_states.agg(
        F.count_if(is_current()).alias("current_rows"), latest_row.alias("previous")
    )
    is_new = F.lit(True)
    reason = F.when(
        (F.col("origin") == EXPORT) & (F.col("current_rows") == 0), "deleted_record"
    )
    # These lookups also have one row per record, so there is no skew until the changes are joined.
    if (accepted_changes := register.published(LATEST_CHANGES)) is not None:
        max_sort_key = F.max(F.struct(_ORDER)).alias("last")
        last_accepted = (
            semi_join(accepted_changes, record_ids)
            .groupBy("objectid")
            .agg(max_sort_key)
        )
        record_states = record_states.join(last_accepted, "objectid", "full")
        is_new = F.isnull("last") | (F.struct(_ORDER) > F.col("last"))
    if (merged := register.published(MERGED_RECORDS)) is not None:
        merged = (
            semi_join(merged, record_ids)
            .distinct()
            .withColumn("reason", F.lit("merged_record"))
        )
        record_states = record_states.join(merged, "objectid", "full")
        reason = F.coalesce("reason", reason)
    changes = skew_join(incoming, record_states, "objectid", "left").where(is_new)
    return changes.drop("last").withColumn("reason", reason)


def _write_versions(
    register: Register, draft: DraftSnapshot, deciding: DataFrame, at: datetime
) -> None:
    is_delete = F.col("op") == "delete"
    current_count = F.zeroifnull("current_rows")
    previous = F.col("previous")
    is_unchanged = (current_count == 1) & (
        F.struct(*POINT) == F.struct(*[previous[c] for c in POINT])
    )
    effective_changes = deciding.where(
        F.when(is_delete, current_count > 0).otherwise(~is_unchanged)
    )
    change_count, upsert_count = effective_changes.agg(
        F.count("*"), F.count_if(~is_delete)
    ).first()
    if not change_count:
        return

    inherited_cols = [
        previous[c].alias(c) for c in register.point_history.columns if c not in POINT
    ]
    new_versions = effective_changes.where(~is_delete).select(
        *POINT, *ORIGIN, *inherited_cols
    )
    new_versions = new_versions.withColumn(
        "gdb_to_date", timestamp_literal(_OPEN_END_TIMESTAMP)
    )
    rows_to_close = find_rows(
        register,
        draft,
        register.roles.parent_table,
        effective_changes.select("objectid"),
    )
    actual_delta = supersede(rows_to_close, new_versions, at).gained
    expected_delta = upsert_count - rows_to_close.count
    if actual_delta != expected_delta:
        raise OnemarkError(
            f"the points were to grow by {expected_delta}, but grew by {actual_delta}"
        )


def _get_rejected_rows(
    incoming: DataFrame, key: str, changes: DataFrame, origin: str
) -> DataFrame:
    rejected = changes.where((F.col("origin") == origin) & F.isnotnull("reason"))
    reasons = rejected.select(F.col("origin_id").alias(key), "reason").distinct()
    return skew_join(incoming, reasons, key).dropDuplicates([key])


def _quarantine(
    register: Register, draft: DraftSnapshot, table: str, rows: DataFrame, key: str
) -> None:
    if (existing := register.published(table)) is not None:
        rows = anti_join(rows, existing.select(key))
    register.extend(draft, table, rows)
