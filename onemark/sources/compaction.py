"""Compact the small files left by commits and micro-batches, without changing any rows."""

from functools import partial

from onemark.errors import OnemarkError
from onemark.operators.parallel import run_concurrently
from onemark.sources.layout import TableLayout
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.stored import StoredTable


def compact_register(register: Register) -> Register:
    """Rewrite points and occupations in their `TableLayout`, and compact the appended tables.

    The published copy depends on no earlier files and stores the match key for every point.
    """
    draft = register.draft()
    history_tables = (register.roles.parent_table, register.roles.child_table)
    jobs = [
        partial(_rewrite_with_layout, register, draft, name) for name in history_tables
    ]
    jobs += [
        partial(_compact_parts, draft, name)
        for name in draft.tables
        if name not in history_tables
    ]
    run_concurrently(draft.spark, jobs)
    return register.at(draft.publish())


def compact_tables(snapshot: Snapshot) -> Snapshot:
    """Publish each appended table as a single part. Stop any stream writing to them first."""
    draft = snapshot.draft()
    run_concurrently(
        draft.spark, [partial(_compact_parts, draft, name) for name in draft.tables]
    )
    return draft.publish()


def _rewrite_with_layout(register: Register, draft: DraftSnapshot, name: str) -> None:
    df = register.table(name)
    layout = TableLayout(register.roles, name)
    draft.adopt(name, StoredTable(draft.spark, df.schema))
    written_count = layout.append(draft, layout.spread(df)).count()
    expected_count = df.count()
    if written_count != expected_count:
        raise OnemarkError(
            f"{name} has {expected_count} rows, but {written_count} were written"
        )


def _compact_parts(draft: DraftSnapshot, name: str) -> None:
    if len(draft.parts(name)) > 1:
        partition_by = draft.tables[name].get("partition_by", [])
        draft.write(
            name, draft.read(name).hint("rebalance", *partition_by), partition_by
        )
