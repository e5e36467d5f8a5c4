"""Versioned writes (SCD Type 2): close the old rows and insert new ones, deleting nothing.

Each history table has a lineage table recording the source of every added version. Its `origin` is
an `edit`, an `export` line, or the `stored` row it was derived from through repairs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.functions.validity import timestamp_literal, is_current
from onemark.operators.joins import stack
from onemark.operators.ordered import rank_rows
from onemark.sources.patches import Patch, WriteStats
from onemark.sources.register import Register, last_row_id_key
from onemark.sources.workspace import materialize

STORED, EDIT, EXPORT = "stored", "edit", "export"
ORIGIN = ["origin", "origin_id"]
# Generated row ids start here to avoid collisions with ids in future deliveries.
FIRST_ADDED_ROW_ID = 10**15
VERSIONED_AT = "versioned_at"


def get_last_version_time(register: Register) -> datetime:
    """Return the latest version start time written to this output or any output in its lineage."""
    timestamps = [
        snapshot.state.get(VERSIONED_AT, "0001-01-01")
        for snapshot in register.lineage()
    ]
    return max(map(datetime.fromisoformat, timestamps))


def require_later_timestamp(register: Register, at: datetime) -> None:
    """Raise unless `at` is later than all versions written so far, to keep history immutable.

    Steps of the same job can share a timestamp by stamping the register with it.
    """
    last_time = get_last_version_time(register)
    is_same_job = register.stamp.get(VERSIONED_AT) == at.isoformat()
    if at < last_time or at == last_time and not is_same_job:
        raise RepairError(
            f"versions were already written at {last_time}, so other changes cannot begin at {at}; "
            "nothing was changed"
        )


def supersede(patch: Patch, replacements: DataFrame, at: datetime) -> WriteStats:
    """Close the rows in `patch` at `at` and insert `replacements` as new versions.

    `replacements` must include the `ORIGIN` columns, and its rows are assigned unused row ids.
    Raises if any row would end before its start time, including externally written rows.
    """
    register = patch.register
    draft = patch.draft
    table = patch.table
    require_later_timestamp(register, at)
    if patch.last_start and at < patch.last_start:
        raise RepairError(
            f"a row of {table} began at {patch.last_start}, so it cannot be closed at {at}; "
            "nothing was changed"
        )
    max_row_id = register.recall(last_row_id_key(table)) or _get_max_row_id(
        register, table
    )
    new_versions = rank_rows(replacements, [], F.struct(ORIGIN)).withColumns(
        {
            "row_id": F.col("position") + max_row_id,
            "gdb_from_date": timestamp_literal(at),
        }
    )
    new_versions = materialize(new_versions, "opened")
    register.extend(
        draft, _origins_table_name(table), new_versions.select("row_id", *ORIGIN)
    )
    closed_versions = patch.rows.withColumn("gdb_to_date", timestamp_literal(at))
    stats = patch.replace(stack([closed_versions, new_versions]))
    draft.state[VERSIONED_AT] = at.isoformat()
    draft.state[last_row_id_key(table)] = max_row_id + patch.count + stats.gained
    return stats


def with_origins(register: Register, table: str, history: DataFrame) -> DataFrame:
    """Add the `ORIGIN` columns and `is_new`, which is false for rows that are their own origin."""
    row_id = F.col("row_id").cast("long")
    defaults = {"is_new": F.lit(False), "origin": F.lit(STORED), "origin_id": row_id}
    origins = register.published(_origins_table_name(table))
    if origins is None:
        return history.withColumns(defaults)
    # Only added versions have lineage entries, so join just those to avoid shuffling the rest.
    is_added = row_id >= FIRST_ADDED_ROW_ID
    joined = history.where(is_added).join(
        origins.withColumn("is_new", F.lit(True)), "row_id", "left"
    )
    joined = joined.withColumns(
        {column: F.coalesce(column, value) for column, value in defaults.items()}
    )
    return stack(
        [joined, history.where(~is_added | row_id.isNull()).withColumns(defaults)]
    )


def first_rows(register: Register) -> DataFrame | None:
    """Map each point `row_id` created by a repair to its original row, `first_row_id`."""
    origins = register.published(_origins_table_name(register.roles.parent_table))
    if origins is None:
        return None
    stored_origins = origins.where(F.col("origin") == STORED)
    return stored_origins.select("row_id", F.col("origin_id").alias("first_row_id"))


def list_versions(register: Register, table: str) -> DataFrame:
    """Return a table's full history with lineage columns, `closed_at` and `is_current`."""
    closed_at = F.when(~is_current(), F.col("gdb_to_date"))
    validity_cols = {"closed_at": closed_at, "is_current": is_current()}
    return with_origins(register, table, register.table(table)).withColumns(
        validity_cols
    )


def _get_max_row_id(register: Register, table: str) -> int:
    existing = [register.table(table), register.published(_origins_table_name(table))]
    existing = stack(df.select("row_id") for df in existing if df is not None)
    added_ids = existing.where(F.col("row_id") >= FIRST_ADDED_ROW_ID)
    return added_ids.agg(F.max("row_id")).first()[0] or FIRST_ADDED_ROW_ID - 1


def _origins_table_name(table: str) -> str:
    return f"{table}_origins"
