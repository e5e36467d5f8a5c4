"""Export net changes since an external replica, such as the source database, was last synchronised.

A record's old state is the version valid at the last sync, and its new state is the current
version. If several versions qualify, the one with the latest start is used. Intermediate versions
are ignored. Changes are split into three phases so that applying them in order never orphans an
occupation in the replica.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.errors import OnemarkError
from onemark.functions.sets import row_hash
from onemark.functions.validity import is_valid_at, is_current
from onemark.history.journal import CHANGED_IN_PLACE
from onemark.history.versions import VERSION_ORDER
from onemark.operators.joins import stack
from onemark.operators.parallel import run_concurrently
from onemark.schemas import VALIDITY
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import materialize

# Phase -> (table, change types).
PHASES = {
    1: ("bases", ["insert", "update"]),
    2: ("occupations", ["insert", "update", "delete"]),
    3: ("bases", ["delete"]),
}


def export_changes(register: Register, since: datetime, output: str) -> Snapshot:
    """Atomically publish the tables `phase_1` to `phase_3` under `output`.

    Before publishing, the written changes are replayed on the old states and must reproduce the
    new ones. The register is not modified. In-place repairs create no versions, so one made after
    `since` raises an error. Rows are selected by their validity dates, so a late-arriving row that
    starts before `since` is assumed to be in the replica already.
    """
    if (changed_at := register.recall(CHANGED_IN_PLACE)) and datetime.fromisoformat(
        changed_at
    ) > since:
        raise OnemarkError(
            f"rows were changed in place at {changed_at}, which the history does not show; undo that "
            "repair and commit it as versions, or send a full copy"
        )
    draft = Snapshot.open(register.spark, output).draft()
    histories = {
        "bases": register.point_history,
        "occupations": register.occupation_history,
    }
    run_concurrently(
        draft.spark,
        [
            partial(_export_table_changes, draft, *table, since)
            for table in histories.items()
        ],
    )
    source_snapshot = register.snapshot if register.snapshot.number else register.source
    return draft.publish(
        since=since.isoformat(),
        of={"root": source_snapshot.root, "number": source_snapshot.number},
    )


def read_exported_changes(export: Snapshot) -> DataFrame:
    """Union all phases of an export, including the `table_name` and `phase` columns."""
    return stack(export.read(f"phase_{phase}") for phase in PHASES)


def net_changes(history: DataFrame, since: datetime) -> DataFrame:
    """Return each changed record's `change`, `old_row_id`, `new_row_id` and column values.

    Values come from the new state, or from the old state for deletes. The comparison is exact,
    case-sensitive and null-safe. Only records whose old and new row IDs differ are compared.
    """
    candidates = history.where(is_valid_at(since) | is_current())
    changed_ids = _get_old_and_new_states(candidates, since, F.col("row_id")).where(
        ~F.equal_null("old", "new")
    )
    changed_ids = changed_ids.select(
        F.explode(F.array("old", "new")).alias("row_id")
    ).dropna()
    changed_versions = candidates.join(
        materialize(changed_ids, "superseded"), "row_id", "left_semi"
    )

    values = F.struct(_drop_version_columns(history).columns).alias("values")
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        _get_old_and_new_states(changed_versions, since, F.struct("row_id", values))
        .where(~F.equal_null("old.values", "new.values"))
        .select(
            change_type,
            "old.row_id",
            "new.row_id",
            F.coalesce("new.values", "old.values"),
        )
        .toDF("change", "old_row_id", "new_row_id", "values")
        .select("change", "old_row_id", "new_row_id", "values.*")
    )


def validate_changes(history: DataFrame, since: datetime, changes: DataFrame) -> None:
    """Raise unless all changes apply cleanly to the old states and reproduce the new states."""
    values = _drop_version_columns(history)
    change_type = F.col("change")
    states = _get_old_and_new_states(history, since, row_hash(values))
    result_hash = F.when(change_type != "delete", row_hash(values)).alias("outcome")
    records = states.join(
        changes.select("objectid", change_type, result_hash), "objectid", "full"
    )

    is_applicable = change_type.isNull() | (
        (change_type == "insert") == F.isnull("old")
    )
    replayed_hash = F.when(change_type.isNull(), F.col("old")).otherwise(
        F.col("outcome")
    )
    is_valid = F.every(is_applicable & replayed_hash.eqNullSafe(F.col("new"))) & (
        F.count("*") == 1
    )
    if (
        invalid_count := records.groupBy("objectid")
        .agg(is_valid.alias("sound"))
        .where("NOT sound")
        .count()
    ):
        raise OnemarkError(
            f"the written changes would leave {invalid_count} records wrong"
        )


def _export_table_changes(
    draft: DraftSnapshot, table: str, history: DataFrame, since: datetime
) -> None:
    changes = materialize(net_changes(history, since), "changes")
    written_phases = []
    for phase, (table_name, change_types) in PHASES.items():
        if table_name == table:
            metadata_cols = {
                "table_name": F.lit(table_name),
                "phase": F.lit(phase).cast("long"),
            }
            phase_changes = changes.where(
                F.col("change").isin(change_types)
            ).withColumns(metadata_cols)
            written_phases.append(draft.write(f"phase_{phase}", phase_changes))
    validate_changes(history, since, stack(written_phases))


def _drop_version_columns(history: DataFrame) -> DataFrame:
    return history.drop("row_id", *VALIDITY)


def _get_old_and_new_states(
    history: DataFrame, since: datetime, value: Column
) -> DataFrame:
    """Return each record's `value` in its `old` and `new` states, or null for a missing state."""

    def get_latest_value(condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct(VERSION_ORDER)))

    old, new = map(get_latest_value, (is_valid_at(since), is_current()))
    return history.groupBy("objectid").agg(old.alias("old"), new.alias("new"))
