"""Incremental pipeline that keeps a register consistent across deliveries."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.functions.sets import tables_fingerprint
from onemark.functions.validity import timestamp_literal
from onemark.history.ingest import ingest, with_last_edit
from onemark.history.merges import reattach_orphans
from onemark.history.superseding import (
    STORED,
    VERSIONED_AT,
    get_last_version_time,
    require_later_timestamp,
    with_origins,
)
from onemark.operators.joins import stack
from onemark.repair.merge import merge_all
from onemark.schemas import TABLES, check_schema
from onemark.sources.register import Register


def process_delivery(
    register: Register,
    at: datetime,
    edits: DataFrame,
    occupations: DataFrame | None = None,
) -> Register:
    """Append and reattach any new occupations, apply the edits, and merge duplicates.

    Each step commits separately, writing versions that start at `at`. Unresolved orphans are
    listed in the `orphans` table.

    Processing is idempotent: a delivery is keyed by its timestamp and row fingerprint, and every
    commit checkpoints its progress. After a failure, repeat the call on the reopened register, or
    on a new output based on it, to resume at the next step. Rerunning a completed delivery is a
    no-op. Any other delivery must be dated after the last commit or is rejected before any write.
    """
    input_tables = {
        "point_edits": check_schema(edits, TABLES["point_edits"], "the edits")
    }
    steps: list[Callable[[Register], Register]] = []
    if occupations is not None:
        input_tables["occupations"] = occupations
        steps.append(lambda reg: reg.add_rows({reg.roles.child_table: occupations}))
        steps.append(lambda reg: reattach_orphans(reg, commit=True, at=at).register)
    steps.append(lambda reg: ingest(reg, at, edits=edits))
    steps.append(lambda reg: merge_all(reg, commit=True, at=at).register)

    checkpoint_key = f"delivery {at.isoformat()} {tables_fingerprint(input_tables)}"
    completed_steps = register.recall(checkpoint_key, 0)
    if not completed_steps:
        require_later_timestamp(register, at)
        _require_no_later_version(register, at, occupations)
    elif completed_steps < len(steps) and get_last_version_time(register) != at:
        raise RepairError(
            f"later commits overtook the delivery of {at}; give it a new date"
        )

    for step_number, step in enumerate(steps[completed_steps:], completed_steps + 1):
        pending = register.stamped(
            {checkpoint_key: step_number, VERSIONED_AT: at.isoformat()}
        )
        register = step(pending)
        if register.snapshot.number == pending.snapshot.number:
            register = pending.at(pending.draft().publish())
    return register


def get_row_lineage(register: Register) -> DataFrame:
    """Trace each current point and occupation to its last edit, or its original row if unedited."""
    roles = register.roles
    points = with_last_edit(
        register, with_origins(register, roles.parent_table, register.points)
    )
    occupations = with_origins(register, roles.child_table, register.occupations)
    tables = {"bases": points, "occupations": occupations}
    combined = stack(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    is_unedited = F.isnull("last_edit_id") & (F.col("origin") == STORED)
    return combined.select(
        "table_name",
        "objectid",
        F.when(is_unedited, F.col("origin_id")).alias("source_row_id"),
        "last_edit_id",
        "globalid",
        "projeto",
        "nome_ponto",
        "parentglobalid",
        "created_date",
    )


def _require_no_later_version(
    register: Register, at: datetime, occupations: DataFrame | None
) -> None:
    """Raise if any version starts after `at`.

    External commits can only be detected by scanning the rows. Future-dated versions are treated
    as data errors and ignored.
    """
    tables = [register.point_history, register.occupation_history, occupations]
    start = F.col("gdb_from_date")
    start_times = stack(df.select(start) for df in tables if df is not None)
    if conflict := start_times.where(
        (start > timestamp_literal(at)) & (start <= timestamp_literal(datetime.now()))
    ).first():
        raise RepairError(
            f"a version was already written at {conflict[0]}, so a delivery cannot be dated {at}; "
            "nothing was changed"
        )
