"""Queries that run repairs and build reports from a directory of tables.

The input directory is never modified. Queries that commit write to a new scratch directory. To
choose the output directory, use the jobs in `onemark.repair.merge` and its sibling modules.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onemark.functions.names import key_display_columns
from onemark.history.ingest import ingest
from onemark.matching.clusters import identity_clusters
from onemark.operators.joins import skew_join, stack
from onemark.operators.parallel import run_concurrently
from onemark.plans import diagnosis, previews, selection
from onemark.plans.changes import list_changes
from onemark.plans.notices import notice_entries, notices
from onemark.plans.plan import RepairPlan, elect_survivors
from onemark.plans.policy import OK
from onemark.repair import in_order, merge, resumable, reviewed, undo
from onemark.repair.rehearsal import rehearse_commit
from onemark.repair.verify import verify_published_repair
from onemark.roles import Roles
from onemark.rules.drafting import DRAFT_RULES, draft_alias_rules
from onemark.schemas import OCCUPATION, POINT, RULE
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

# Column roles for a product catalogue: parts are deduplicated per brand; line items reference them.
PART_ROLES = Roles(
    parent_table="part",
    child_table="lineitem",
    project="p_brand",
    name="p_name",
    id="p_partkey",
    record="p_partkey",
    row="p_partkey",
    created=None,
    link="l_partkey",
    valid_to=None,
)

# Default aliases and patterns for the single-group repairs.
_PROJECT_ALIASES = "4870, 4870 B"
_POINT_ALIASES = "SEDE 1,sede1,SEDE-1"
_PROJECT_PATTERNS = ("4870", "4870 %")
_POINT_PATTERNS = ("sede_1", "SEDE1")

_SURVIVOR = ["survivor_objectid", "survivor_globalid"]
_TOTALS = ["rows_deleted", "children_moved"]


def merge_exact(
    spark: SparkSession, data_dir: str, project: str = "4870", point: str = "Sede 1"
) -> DataFrame:
    """Dry-run the merge of one point's duplicates and return the result with photo counts."""
    repair = merge.merge_exact(Register.open(spark, data_dir), project, point)
    return _run_after_check(repair, project, point)


def merge_aliases(
    spark: SparkSession,
    data_dir: str,
    projects: str = _PROJECT_ALIASES,
    points: str = _POINT_ALIASES,
    canonical_project: str = "4870",
    canonical_point: str = "Sede 1",
) -> DataFrame:
    """Dry-run the merge of one point across the listed aliases and return the result."""
    register = Register.open(spark, data_dir)
    repair = merge.merge_aliases(
        register, projects, points, canonical_project, canonical_point
    )
    return _run_after_check(repair, canonical_project, canonical_point)


def merge_patterns(
    spark: SparkSession,
    data_dir: str,
    projects: Sequence[str] = _PROJECT_PATTERNS,
    points: Sequence[str] = _POINT_PATTERNS,
    canonical_project: str = "4870",
    canonical_point: str = "Sede 1",
) -> DataFrame:
    """Dry-run the merge of pattern matches into one point and return the merge notice."""
    register = Register.open(spark, data_dir)
    repair = merge.merge_patterns(
        register, projects, points, canonical_project, canonical_point
    )
    return repair.notices().drop("rule_id", "survivor_row_id")


def merge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bulk repair and report every duplicate group, including failed groups."""
    report = merge.merge_all(Register.open(spark, data_dir)).report
    return report.select(
        *key_display_columns(), "status", "members", *_SURVIVOR, *_TOTALS
    )


def merge_all_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each project atomically and return per-project outcomes."""
    register = Register.open(spark, data_dir)
    repair = merge.merge_all(
        register, commit=True, on_error=merge.OnError.CANCEL_PROJECT
    )
    return merge.project_outcomes(repair)


def merge_with_column_roles(
    spark: SparkSession, data_dir: str, roles: Roles = PART_ROLES
) -> DataFrame:
    """Merge and report every duplicate group in the parent and child tables defined by `roles`."""
    report = merge.merge_all(
        Register.open(spark, data_dir, roles=roles), commit=True
    ).report
    return report.select(
        F.col("project_key").alias(roles.project),
        F.col("name_key").alias(roles.name),
        "status",
        "members",
        F.col("survivor_globalid").alias("survivor_id"),
        *_TOTALS,
    )


def merge_by_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all alias rules in bulk and report each rule's outcome."""
    register = Register.open(spark, data_dir)
    report = merge.merge_by_alias_rules(register, register.table("alias_rules")).report
    return report.select(
        "rule_id", "status", "members", "distinct_ids", "null_ids", *_SURVIVOR, *_TOTALS
    )


def merge_by_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all pattern rules in bulk and report each rule's outcome."""
    register = Register.open(spark, data_dir)
    report = merge.merge_by_pattern_rules(
        register, register.table("pattern_rules")
    ).report
    return report.select("rule_id", "status", "members", *_SURVIVOR, *_TOTALS)


def merge_rules_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alias rules sequentially and report each rule's outcome at the time it ran."""
    register = Register.open(spark, data_dir)
    repair = in_order.merge_rules_in_order(
        register, register.table("alias_rules"), commit=True
    )
    return repair.report.select(
        "rule_id", "status", "members", "survivor_row_id", *_TOTALS
    )


def merge_suggested_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the suggested alias rules to show what they would merge if accepted."""
    register = draft_alias_rules(Register.open(spark, data_dir))
    report = merge.merge_by_alias_rules(register, register.table(DRAFT_RULES)).report
    return report.select(*RULE, "status", "members", *_SURVIVOR, *_TOTALS)


def merge_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of points connected by name or id, which also resolves overlapping groups."""
    register = Register.open(spark, data_dir)
    clusters = materialize(identity_clusters(register.points), "clusters")
    report = merge.merge_clusters(register, clusters).report
    return report.select("survivor_row_id", "status", "members", *_SURVIVOR, *_TOTALS)


def preview_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member of every duplicate group, with its occupations and planned action."""
    register = Register.open(spark, data_dir)
    groups = selection.duplicates(register.points)
    members = materialize(elect_survivors(groups), "members")
    return previews.exact_preview(members, groups.keys, register.occupations).drop(
        *groups.keys
    )


def preview_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point matched by an alias rule, with its occupations and planned action."""
    register = Register.open(spark, data_dir)
    members = elect_survivors(
        selection.by_alias_rules(register.points, register.table("alias_rules"))
    )
    return previews.alias_preview(members, register.occupations)


def preview_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants matched by each pattern rule."""
    register = Register.open(spark, data_dir)
    rules = register.table("pattern_rules")
    members = elect_survivors(selection.by_pattern_rules(register.points, rules))
    return previews.pattern_preview(members, rules)


def change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell that the alias rules would update and every row that they would delete."""
    register = Register.open(spark, data_dir)
    plan = merge.plan_alias_rules(register, register.table("alias_rules"))
    return list_changes(plan, register.occupations)


def merge_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that block duplicate groups from merging, with every check they fail."""
    register = Register.open(spark, data_dir)
    return diagnosis.find_blockers(register.points, register.occupations)


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of the three merge policies for each duplicate group."""
    register = Register.open(spark, data_dir)
    return diagnosis.policy_outcomes(register.points, register.occupations)


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a merge notice for every group that the bulk repair would merge."""
    plan = merge.plan_all(Register.open(spark, data_dir)).settled()
    return (
        notices(plan)
        .where(F.col("status") == OK)
        .select(
            "survivor_row_id", *_SURVIVOR, "projeto", "nome_ponto", "losers", *_TOTALS
        )
    )


def merge_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `merge_report` lists as one numbered row per loser, supporting any group size."""
    plan = merge.plan_all(Register.open(spark, data_dir)).settled()
    return notice_entries(plan).select(*key_display_columns(), "position", "entry")


def alias_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a merge notice for every applicable alias rule, listing each remapped id once."""
    register = Register.open(spark, data_dir)
    plan = merge.plan_alias_rules(register, register.table("alias_rules")).settled()
    return (
        notices(plan)
        .where(F.col("status") == OK)
        .select(
            "rule_id", "projeto", "nome_ponto", *_SURVIVOR, "losers", "children_moved"
        )
        .withColumnsRenamed(
            {"projeto": "canonical_project", "nome_ponto": "canonical_point"}
        )
    )


def reparent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the bulk repair and return the occupations, flagging those whose parent changed."""
    repair = merge.merge_all(Register.open(spark, data_dir), commit=True)
    previous_parents = repair.before.occupations.select(
        "row_id", F.col("parentglobalid").alias("former")
    )
    parent_changed = ~F.equal_null("parentglobalid", "former")
    occupations = repair.occupations.join(previous_parents, "row_id")
    return occupations.select("row_id", *OCCUPATION, parent_changed.alias("changed"))


def delete_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the bulk repair and return the remaining points."""
    repair = merge.merge_all(Register.open(spark, data_dir), commit=True)
    return repair.points.select("row_id", *POINT)


def purge_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the alias rules and return the points, tagging each survivor with its rule id."""
    register = Register.open(spark, data_dir)
    repair = merge.merge_by_alias_rules(
        register, register.table("alias_rules"), commit=True
    )
    return _points_with_rule(repair.plan, repair.points)


def rename_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points after applying pattern rules, tagging each renamed point with its rule id."""
    register = Register.open(spark, data_dir)
    rules = register.table("pattern_rules")
    return _points_with_rule(*merge.points_after_patterns(register, rules))


def commit_reviewed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bulk repair plan, ingest the field edits, and commit the groups that remain valid."""
    register = Register.open(spark, data_dir)
    plan_path = reviewed.store_plan(register)
    updated_register = ingest(register, edits=register.table("point_edits"))
    return reviewed.plan_outcomes(
        reviewed.commit_plan(updated_register, plan_path), plan_path
    )


def repair_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every duplicate group, alias rule and pattern rule that fails validation, with counts."""
    register = Register.open(spark, data_dir)
    planners = [
        partial(merge.plan_all, register),
        partial(merge.plan_alias_rules, register, register.table("alias_rules")),
        partial(merge.plan_pattern_rules, register, register.table("pattern_rules")),
    ]
    failed_groups = stack(map(diagnosis.failures, run_concurrently(spark, planners)))
    detail_columns = ["status", "members", "offenders", "expected", "actual", "message"]
    report = failed_groups.select(
        "policy", "rule_id", *key_display_columns(), *detail_columns
    )
    return register.draft().write("failures", report)


def verify_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the bulk repair and verify each repaired group's counts in the published tables."""
    return verify_published_repair(
        merge.merge_all(Register.open(spark, data_dir), commit=True)
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts readers see after a bulk repair's dry run, crash, commit and rerun."""
    return rehearse_commit(Register.open(spark, data_dir))


def resume_repair(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Apply alias rules in batches, stop and resume after the first, and report the final log."""
    register = Register.open(spark, data_dir)
    rules = register.table("alias_rules")
    resumable.merge_in_batches(register, rules, batches, max_commits=1)
    return resumable.finished_rules(
        resumable.merge_in_batches(register.reopen(), rules, batches)
    )


def undo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the bulk repair, roll it back, and return the restored rows."""
    repair = merge.merge_all(Register.open(spark, data_dir), commit=True)
    return undo.restored_rows(
        repair.register, undo.undo_last_repair(repair.register.reopen())
    )


def _run_after_check(repair: merge.Repair, project: str, point: str) -> DataFrame:
    status = repair.report.select("status").first()["status"]
    return repair.after_check(project, point).select(F.lit(status).alias("status"), "*")


def _points_with_rule(plan: RepairPlan, points: DataFrame) -> DataFrame:
    survivor_rules = plan.applied.select(
        F.col("survivor_globalid").alias("globalid"), "rule_id"
    )
    return skew_join(points, survivor_rules, "globalid", "left").select(
        "row_id", *POINT, "rule_id"
    )
