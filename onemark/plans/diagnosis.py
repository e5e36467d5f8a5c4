"""Diagnose why duplicate groups fail their checks and compare outcomes across policies."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import explode_matching_labels
from onemark.functions.names import key_display_columns
from onemark.operators.joins import stack
from onemark.plans.plan import RepairPlan, assess_groups, plan_repair
from onemark.plans.policy import ALIASES, EXACT, OK, POLICIES, Policy, failure_message
from onemark.plans.selection import duplicates
from onemark.sources.workspace import materialize


def find_blockers(points: DataFrame, occupations: DataFrame) -> DataFrame:
    """Return one row per duplicate group member and `EXACT` policy check that it fails."""
    plan = plan_repair(duplicates(points), occupations, EXACT)
    is_survivor = F.col("row_id") == F.col("survivor_row_id")
    is_loser = EXACT.is_loser()
    is_childless = F.col("children") == 0
    failed_check = explode_matching_labels(
        overlap=F.col("contested"),
        null_survivor_id=is_survivor & F.isnull("globalid"),
        childless_loser=is_loser & is_childless,
        moved_mismatch=is_loser & ~is_childless & (F.col("other_objectids") > 1),
        deleted_mismatch=~is_loser & ~is_survivor,
    )
    return plan.with_claims(plan.members).select(
        "row_id",
        failed_check.alias("problem"),
        *key_display_columns(),
        "objectid",
        "globalid",
    )


def failures(plan: RepairPlan) -> DataFrame:
    """Return the groups that failed a check, with failure counts and a message."""
    return plan.groups.where(F.col("status") != OK).select(
        F.lit(plan.policy.name).alias("policy"),
        *plan.keys,
        "status",
        "members",
        "offenders",
        "expected",
        "actual",
        failure_message().alias("message"),
    )


def policy_outcomes(points: DataFrame, occupations: DataFrame) -> DataFrame:
    """Return one row per duplicate group and policy, evaluating each group in isolation."""
    selection = duplicates(points)
    # The `ALIASES` policy needs the most detail per claim, so reuse its claims for all three.
    claims = materialize(plan_repair(selection, occupations, ALIASES).claims, "claims")

    def evaluate_policy(policy: Policy) -> DataFrame:
        isolated_policy = replace(
            policy, checks=tuple(check for check in policy.checks if check != "overlap")
        )
        return assess_groups(claims, selection, isolated_policy).withColumn(
            "policy", F.lit(policy.name)
        )

    return stack(map(evaluate_policy, POLICIES)).select(
        *key_display_columns(), "policy", "status", "rows_deleted", "children_moved"
    )
