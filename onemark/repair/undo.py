"""Roll back an in-place repair using the original rows that it saved."""

from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.history.journal import CHANGE_LOG, MERGED_RECORDS, MOVES
from onemark.operators.joins import stack
from onemark.sources.patches import find_rows, replaced_rows_table_name
from onemark.sources.register import Register
from onemark.sources.snapshots import Snapshot


def can_undo(register: Register) -> bool:
    """Return whether points and occupations are unchanged since the last logged repair."""
    return (register.recall(CHANGE_LOG) or {}).get("revision") == register.revision


def undo_last_repair(register: Register) -> Register:
    """Restore both tables and the journal from the change log. A second call is a no-op.

    The repair may belong to an upstream output, in which case that output is not modified.
    """
    if not can_undo(register):
        return register
    roles = register.roles
    if roles.row not in register.occupations.columns:
        raise RepairError(
            f"undoing needs the unique column {roles.row} in {roles.child_table}"
        )

    draft, (repair_snapshot, *ancestors) = register.draft(), _repair_snapshot_lineage(
        register
    )
    for table in (roles.parent_table, roles.child_table):
        original_rows = repair_snapshot.read(replaced_rows_table_name(table))
        find_rows(register, draft, table, original_rows.select(roles.row)).replace(
            original_rows
        )
    for name in (MOVES, MERGED_RECORDS):
        journals = (snapshot.stored(name) for snapshot in ancestors if name in snapshot)
        draft.adopt(name, next(journals, repair_snapshot.stored(name).only([])))
    restored_state = {
        **repair_snapshot.state[CHANGE_LOG]["former_state"],
        CHANGE_LOG: None,
    }
    return register.at(draft.publish(**restored_state))


def restored_rows(repaired: Register, restored: Register) -> DataFrame:
    """Return the points restored by an undo and the occupations whose parent link it reverted."""
    ids = ["row_id", "objectid", "globalid"]
    points = restored.points.join(repaired.points, "row_id", "left_anti").select(
        F.lit("bases").alias("table_name"),
        *ids,
        "projeto",
        "nome_ponto",
        "created_date",
    )
    link_cols = ["parentglobalid", "undone_parentglobalid"]
    undone = repaired.occupations.select("row_id", "parentglobalid").withColumnRenamed(
        *link_cols
    )
    occupations = (
        restored.occupations.join(undone, "row_id")
        .where(~F.equal_null(*link_cols))
        .select(
            F.lit("occupations").alias("table_name"), *ids, "created_date", *link_cols
        )
    )
    return stack([points, occupations])


def _repair_snapshot_lineage(register: Register) -> list[Snapshot]:
    """Return the logged repair's snapshot, the previous snapshot, and their upstream sources."""
    output, *sources = dropwhile(
        lambda s: CHANGE_LOG not in s.state, register.lineage()
    )
    version = output.state[CHANGE_LOG]["snapshot"]
    snapshots = [
        Snapshot.open(register.spark, output.root, n) for n in (version, version - 1)
    ]
    return snapshots + [source for source in sources if source.root != output.root]
