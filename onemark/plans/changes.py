"""Derive row-level changes from a repair plan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import skew_join, stack
from onemark.plans.plan import RepairPlan
from onemark.sources.workspace import materialize

# Maps each name column to the rule column that holds its canonical value.
CANONICAL = {"projeto": "canonical_project", "nome_ponto": "canonical_point"}

_IDS = ["row_id", "objectid", "globalid"]


@dataclass(frozen=True)
class Changes:
    """The changes that a repair applies to the points and occupations tables.

    Attributes:
        moves: One row per retired `parentglobalid`, with its `new_parent`.
        edits: One row per affected point, which is either `deleted` or given the `CANONICAL` names.
        expected: The expected final `occupations`, `children_gained` and `rows_deleted` per
            `survivor_globalid`, used to validate the result.
    """

    moves: DataFrame
    edits: DataFrame
    expected: DataFrame


def changes_from_plan(plan: RepairPlan) -> Changes:
    """Build the changes for all groups that passed their checks."""
    if plan.policy.purges_copies:
        merged_ids = materialize(get_merged_ids(plan), "merged")
        return build_purge_changes(plan.points, merged_ids, plan.applied)

    canonical_cols = list(CANONICAL.values())
    losers = materialize(plan.losers, "losers")
    edits = losers.withColumn("deleted", F.lit(True))
    edits = edits.withColumns(dict.fromkeys(canonical_cols, F.lit(None).cast("string")))
    if plan.policy.renames:
        survivors = plan.applied.select(
            *plan.keys, F.col("survivor_globalid").alias("globalid"), *canonical_cols
        )
        renamed = skew_join(plan.points, survivors, "globalid").withColumn(
            "deleted", F.lit(False)
        )
        edits = materialize(stack([edits, renamed]), "edits")
    retired_ids = losers.select(*plan.keys, "globalid", "survivor_globalid")
    if "moved_mismatch" not in plan.policy.checks:
        # Without this check, several non-surviving rows may share a `globalid`.
        retired_ids = retired_ids.distinct()
    return Changes(_parent_moves(retired_ids), edits, plan.applied)


def get_merged_ids(plan: RepairPlan) -> DataFrame:
    """Map each `globalid` in the rules that passed to its survivor's ids and canonical names."""
    member_ids = plan.members.select(*plan.keys, "globalid").distinct()
    survivor_cols = ["survivor_row_id", "survivor_globalid", *CANONICAL.values()]
    return skew_join(
        member_ids, plan.applied.select(*plan.keys, *survivor_cols), plan.keys
    )


def build_purge_changes(
    points: DataFrame, merged_ids: DataFrame, expected: DataFrame
) -> Changes:
    """Build changes that delete every point with a merged id except the survivor's row.

    `merged_ids` has one row per `globalid`, with its survivor's ids and the `CANONICAL` names.
    """
    is_deleted = F.col("row_id") != F.col("survivor_row_id")
    edits = skew_join(points, merged_ids, "globalid").withColumn("deleted", is_deleted)
    return Changes(_parent_moves(merged_ids), materialize(edits, "edits"), expected)


def list_changes(plan: RepairPlan, occupations: DataFrame) -> DataFrame:
    """Return one row for each cell the plan would update and each row it would delete."""
    changes = changes_from_plan(plan)
    reparented = skew_join(occupations, changes.moves, "parentglobalid").select(
        *plan.keys,
        F.lit("occupations").alias("table_name"),
        *_IDS,
        F.lit("reparent").alias("change"),
        F.lit("parentglobalid").alias("column_name"),
        F.col("parentglobalid").alias("old_value"),
        F.col("new_parent").alias("new_value"),
    )

    fields = ["change", "column_name", "old_value", "new_value"]
    deletion = F.array(F.lit("delete"), *[F.lit(None)] * 3)
    renames = [
        F.when(
            ~F.equal_null(column, canonical),
            F.array(F.lit("rename"), F.lit(column), column, canonical),
        )
        for column, canonical in CANONICAL.items()
    ]
    row_changes = F.when(F.col("deleted"), F.array(deletion)).otherwise(
        F.array_compact(F.array(renames))
    )
    point_changes = changes.edits.withColumn("cell", F.explode(row_changes)).select(
        *plan.keys,
        F.lit("bases").alias("table_name"),
        *_IDS,
        *[F.col("cell")[index].alias(field) for index, field in enumerate(fields)],
    )
    return reparented.unionByName(point_changes)


def _parent_moves(id_mapping: DataFrame) -> DataFrame:
    retired_ids = id_mapping.where(F.col("globalid") != F.col("survivor_globalid"))
    return retired_ids.withColumnsRenamed(
        {"globalid": "parentglobalid", "survivor_globalid": "new_parent"}
    )
