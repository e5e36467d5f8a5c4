"""Apply changes in a safe order: reparent the children, validate foreign keys, then delete.

Child rows keep their IDs and are never copied or deleted, so their dependents, such as photos and
image files, stay linked without being updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.operators.joins import count_by, skew_join, stack, row_count_difference
from onemark.plans.changes import Changes
from onemark.roles import Roles
from onemark.sources.register import Register


def apply_changes(register: Register, changes: Changes) -> tuple[DataFrame, DataFrame]:
    """Return the current points and occupations with the changes applied and counts validated."""
    _validate_links(register, changes)
    points = apply_parent_edits(register.points, changes.edits, register.roles)
    expected_deletions = changes.expected.agg(F.sum("rows_deleted")).first()[0] or 0
    validate_deletions(
        row_count_difference(register.points, points), expected_deletions
    )
    return points, reparent_child_rows(
        register.occupations, changes.moves, register.roles
    )


def reparent_child_rows(
    children: DataFrame, moves: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Return all child rows, remapping foreign keys from retired parents to their replacements."""
    parent_map = moves.select("parentglobalid", "new_parent").toDF(
        roles.link, "_new_parent"
    )
    foreign_key = F.coalesce("_new_parent", roles.link).cast(
        children.schema[roles.link].dataType
    )
    reparented = skew_join(children, parent_map, roles.link, "left").withColumn(
        roles.link, foreign_key
    )
    return reparented.select(children.columns)


def apply_parent_edits(
    parents: DataFrame, edits: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Apply deletes and renames to the parent rows in a single pass."""
    edit = F.struct("deleted", "canonical_project", "canonical_point")
    name_updates = {
        column: F.when(F.isnull("_edit"), F.col(column)).otherwise(
            F.col(f"_edit.{field}")
        )
        for column, field in [
            (roles.project, "canonical_project"),
            (roles.name, "canonical_point"),
        ]
    }
    return (
        parents.join(
            edits.select("row_id", edit).toDF(roles.row, "_edit"), roles.row, "left"
        )
        .where(F.isnull("_edit") | ~F.col("_edit.deleted"))
        .withColumns(name_updates)
        .select(parents.columns)
    )


def validate_deletions(actual: int, expected: int) -> None:
    """Raise `RepairError` if the number of deleted points differs from the plan."""
    if actual != expected:
        raise RepairError(
            f"{expected} points were to be deleted, but {actual} are gone"
        )


def _validate_links(register: Register, changes: Changes) -> None:
    """Validate that survivors get all their occupations, retired IDs keep none, and none are lost.

    Since nothing is written, remapping per-parent counts is as strong a check as remapping the rows.
    """
    survivors = changes.expected.select("survivor_globalid", "occupations")
    expected_counts = changes.moves.select(
        "parentglobalid", F.lit(0).alias("wanted")
    ).union(survivors)
    occupations = register.roles.as_occupations(register.occupations)
    before_counts = count_by(occupations, "parentglobalid", "before")
    # If the ID set is small enough to broadcast, the optimizer pushes this filter down to the scan.
    before_counts = before_counts.join(expected_counts, "parentglobalid", "left_semi")
    after_counts = reparent_child_rows(before_counts, changes.moves).withColumnRenamed(
        "before", "after"
    )
    counts = stack([before_counts, after_counts, expected_counts])
    before, after, mismatches = (
        counts.fillna(0, ["before", "after"])
        .groupBy("parentglobalid")
        .agg(*[F.sum(column).alias(column) for column in ("before", "after", "wanted")])
        .agg(
            F.sum("before"),
            F.sum("after"),
            F.count_if(F.col("after") != F.col("wanted")),
        )
        .first()
    )
    if before != after:
        raise RepairError(
            f"there were {before} occupations, but {after} after moving them"
        )
    if mismatches:
        raise RepairError(
            f"{mismatches} points do not have the expected occupations after the move"
        )
