"""Commit a reviewed bulk repair to data that field crews may have edited since the review.

Only reviewed groups that are still valid are applied. A group is stale if it no longer passes
validation, or if its survivor or losers are no longer the same records with the same ids.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import KEY, key_display_columns, with_match_key
from onemark.operators.joins import count_by
from onemark.plans.plan import RepairPlan, plan_due_groups
from onemark.repair.merge import Repair, execute, merge_all
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

STALE_GROUPS = "stale_groups"

_MEMBER = [*KEY, "objectid", "globalid", "survives"]
_TOTALS = ["rows_deleted", "children_moved"]


def store_plan(register: Register) -> str:
    """Dry-run `merge_all`, save the members of valid groups, and return the plan's path."""
    dry_run = merge_all(register)
    _applied_members(dry_run.plan).write.parquet(f"{dry_run.folder}/plan")
    return f"{dry_run.folder}/plan"


def commit_plan(register: Register, path: str, at: datetime | None = None) -> Repair:
    """Merge the saved groups that are still valid, and write `STALE_GROUPS` alongside the report."""
    reviewed = register.spark.read.parquet(path)
    reviewed_keys = materialize(reviewed.select(KEY).distinct(), "due")
    plan = plan_due_groups(
        register.points, register.occupations, reviewed_keys
    ).settled()
    previous = reviewed.withColumn("sign", F.lit(1))
    current = _applied_members(plan).withColumn("sign", F.lit(-1))
    net_counts = (
        previous.union(current).groupBy(_MEMBER).agg(F.sum("sign").alias("balance"))
    )
    changed_members = net_counts.where(F.col("balance") != 0)
    stale_keys = materialize(changed_members.select(KEY).distinct(), "stale")
    valid_plan = replace(plan, groups=plan.groups.join(stale_keys, KEY, "left_anti"))
    findings = {STALE_GROUPS: stale_keys.select(key_display_columns())}
    return execute(register, valid_plan, commit=True, at=at, findings=findings)


def plan_outcomes(repair: Repair, path: str) -> DataFrame:
    """Return each saved group with its `commit_plan` outcome and current point count."""
    survivor_aggs = {
        f"survivor_{column}": F.max(F.when(F.col("survives"), F.col(column)))
        for column in ("objectid", "globalid")
    }
    planned_groups = (
        repair.register.spark.read.parquet(path)
        .groupBy(KEY)
        .agg(*survivor_aggs.values(), F.count_if(~F.col("survives")))
        .toDF(*KEY, *survivor_aggs, "planned_losers")
    )
    outcome = (
        F.when(F.isnull("rows_deleted"), "stale")
        .otherwise("committed")
        .alias("outcome")
    )
    return (
        planned_groups.join(repair.report.select(*KEY, *_TOTALS), KEY, "left")
        .join(
            count_by(with_match_key(repair.register.points), KEY, "points_after"),
            KEY,
            "left",
        )
        .select(
            *key_display_columns(),
            *survivor_aggs,
            "planned_losers",
            outcome,
            *_TOTALS,
            "points_after",
        )
        .fillna(0, [*_TOTALS, "points_after"])
    )


def _applied_members(plan: RepairPlan) -> DataFrame:
    is_survivor = F.col("row_id") == F.col("survivor_row_id")
    return plan.applied_members.withColumn("survives", is_survivor).select(_MEMBER)
