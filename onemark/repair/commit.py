"""Commit changes, either in place with an undo log or as new row versions that preserve history.

Both modes rewrite only the files containing changed rows, collect row counts during the write, and
record the retired IDs and records in the journal.
"""

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.functions.sets import checksum
from onemark.history import journal
from onemark.history.superseding import (
    get_last_version_time,
    require_later_timestamp,
    supersede,
    with_origins,
)
from onemark.operators.joins import select_as
from onemark.operators.parallel import run_concurrently
from onemark.plans.changes import CANONICAL, Changes
from onemark.repair.apply import (
    validate_deletions,
    apply_parent_edits,
    reparent_child_rows,
)
from onemark.schemas import VALIDITY, check_schema
from onemark.sources.patches import Patch, WriteStats, find_rows
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot


def commit_changes(
    register: Register,
    draft: DraftSnapshot,
    changes: Changes,
    at: datetime | None = None,
    **state: Any,
) -> Register:
    """Publish the changes and `state`, as versions valid from `at` or in place if `at` is None."""
    if not write_changes(register, draft, changes, at):
        return register
    if at is None:
        state_keys = [*state, journal.CHANGED_IN_PLACE]
        draft.state[journal.CHANGE_LOG] = {
            "snapshot": draft.number,
            "revision": register.at(draft).revision,
            "former_state": {key: register.recall(key) for key in state_keys},
        }
    return register.at(draft.publish(**state))


def write_changes(
    register: Register,
    draft: DraftSnapshot,
    changes: Changes,
    at: datetime | None,
    shelf: str | None = None,
) -> bool:
    """Write both tables to the draft; return False for a no-op replay of the last versioned commit.

    Any other changes at an already used timestamp are rejected. `shelf` is the location of all
    the rows to change, if they were staged separately.
    """
    roles, edits = register.roles, changes.edits
    if at is not None:
        is_renamed = F.array(*CANONICAL) != F.array(*CANONICAL.values())
        edits = edits.where(F.col("deleted") | is_renamed)
    keys_by_table = {
        roles.child_table: select_as(changes.moves, "parentglobalid", roles.link),
        roles.parent_table: select_as(edits, "row_id", roles.row),
    }
    lookups = [
        partial(find_rows, register, draft, *item, shelf)
        for item in keys_by_table.items()
    ]
    child_patch, parent_patch, expected = run_concurrently(
        register.spark, [*lookups, partial(_expected_totals, changes)]
    )
    if at is not None:
        if (
            at == get_last_version_time(register)
            and not child_patch.count
            and not parent_patch.count
        ):
            return False
        require_later_timestamp(register, at)
    draft.state[journal.CHANGE_LOG] = None

    link_checksum = write_moves(child_patch, changes.moves, at)
    if (child_patch.count, link_checksum) != (expected.gained, expected.links):
        raise RepairError(
            f"not every survivor has the expected occupations after the move: {expected.gained} "
            f"were to arrive in all, and {child_patch.count} did"
        )
    write_rows = partial(
        _replace, parent_patch, apply_parent_edits(parent_patch.rows, edits, roles), at
    )
    write_journal = partial(journal.record_merged, register, draft, changes.edits)
    write_stats, _ = run_concurrently(register.spark, [write_rows, write_journal])
    validate_deletions(-write_stats.gained, expected.deleted)
    return True


def write_moves(patch: Patch, moves: DataFrame, at: datetime | None) -> int:
    """Write the reparented occupations and validate that their row count is unchanged.

    Returns the `checksum` of the written foreign keys, which reflects how many each parent received.
    """
    write_rows = partial(
        _replace,
        patch,
        reparent_child_rows(patch.rows, moves, patch.register.roles),
        at,
    )
    write_journal = partial(journal.record_moves, patch, moves, at or datetime.now())
    write_stats, _ = run_concurrently(patch.register.spark, [write_rows, write_journal])
    if write_stats.gained:
        raise RepairError(
            f"moving the occupations changed their number by {write_stats.gained}"
        )
    return write_stats.checksum


def _expected_totals(changes: Changes) -> Row:
    gained = F.col("children_gained")
    return changes.expected.agg(
        F.zeroifnull(F.sum(gained)).alias("gained"),
        checksum(["survivor_globalid"], times=gained).alias("links"),
        F.zeroifnull(F.sum("rows_deleted")).alias("deleted"),
    ).first()


def _replace(outdated: Patch, changed: DataFrame, at: datetime | None) -> WriteStats:
    if not outdated.count:
        return WriteStats()
    if at is None:
        outdated.draft.state[journal.CHANGED_IN_PLACE] = datetime.now().isoformat()
        return outdated.replace(changed)
    check_schema(changed, {"row_id": "bigint", **VALIDITY}, outdated.table)
    return supersede(
        outdated, with_origins(outdated.register, outdated.table, changed), at
    )
