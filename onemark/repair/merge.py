"""Repair jobs that merge duplicate points.

Each job keeps the oldest point in a group (the survivor), reassigns the occupations of the other
points (the losers) to it, and deletes the losers. All validation runs before any change. Unless
`commit` is set, a job is a dry run: it writes its report and exposes the repaired tables without
publishing them.

A commit updates rows in place and can be undone. Given a timestamp `at`, it instead closes the old
row versions at that time and opens new ones, recording the repair while preserving history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.audit.links import photo_counts
from onemark.errors import RepairError
from onemark.functions.names import folded
from onemark.history.superseding import first_rows
from onemark.operators.joins import select_as, count_by, semi_join, skew_join
from onemark.plans import previews, selection
from onemark.plans.changes import changes_from_plan
from onemark.plans.diagnosis import failures
from onemark.plans.notices import notices
from onemark.plans.plan import RepairPlan, plan_repair, with_status
from onemark.plans.policy import ALIASES, EXACT, OK, PATTERNS, Policy
from onemark.repair.apply import apply_changes, apply_parent_edits
from onemark.repair.commit import commit_changes
from onemark.rules.review import invalid_patterns
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

CANCELLED = "cancelled"
FAILURES_SHOWN = 5
RENAMED_POINTS = "renamed_points"


class OnError(StrEnum):
    """How a run handles a group that fails validation."""

    SKIP = "skip"
    CANCEL_PROJECT = "cancel-project"
    RAISE = "raise"


@dataclass(frozen=True)
class Repair:
    """The result of a repair job.

    Attributes:
        before: The input register.
        register: The currently published register; the same as `before` after a dry run.
        folder: The directory containing the run's report.
    """

    plan: RepairPlan
    before: Register
    register: Register
    folder: str

    @property
    def report(self) -> DataFrame:
        """One row per group, including failed groups, with its status, survivor and totals."""
        return self.plan.groups

    @property
    def points(self) -> DataFrame:
        """The current points after the repair, whether or not it was committed."""
        return self._tables[0]

    @property
    def occupations(self) -> DataFrame:
        """The current occupations after the repair, whether or not it was committed."""
        return self._tables[1]

    def notices(self) -> DataFrame:
        """Return the report with each group's losers listed oldest first."""
        return notices(self.plan)

    def preview(self) -> DataFrame:
        """Return the selected points before the repair, with the planned action for each."""
        plan = self.plan
        occupations = self.before.occupations
        if plan.policy == PATTERNS:
            preview_df = previews.pattern_preview(plan.members, plan.groups)
            sort_columns = ["projeto", "nome_ponto"]
        elif plan.policy == ALIASES:
            preview_df = previews.alias_preview(plan.members, occupations)
            sort_columns = [
                "created_date",
                "base_objectid",
                "base_row_id",
                "ocupacao_objectid",
            ]
        else:
            preview_df = previews.exact_preview(plan.members, plan.keys, occupations)
            sort_columns = ["ordem", "ocupacao_objectid"]
        return preview_df.orderBy(*plan.keys, *map(F.asc_nulls_last, sort_columns))

    def after_check(self, project: str, point: str) -> DataFrame:
        """Return points matching these names after the repair, with occupations and photo counts."""

        def filter_children(parents: DataFrame, children: DataFrame) -> DataFrame:
            return semi_join(children, select_as(parents, "globalid", "parentglobalid"))

        points = materialize(
            self.points.where(selection.matches_names(project, point)), "points"
        )
        occupations = materialize(
            filter_children(points, self.occupations), "occupations"
        )
        photos = filter_children(occupations, self.register.photos)
        return photo_counts(points, occupations, photos, oldest_first=True)

    @cached_property
    def _tables(self) -> tuple[DataFrame, DataFrame]:
        """The repaired tables. After a dry run, changes are applied and verified on first access."""
        if self.register is self.before:
            return apply_changes(self.before, changes_from_plan(self.plan))
        return self.register.points, self.register.occupations


def merge_exact(
    register: Register,
    project: str,
    point: str,
    *,
    commit: bool = False,
    at: datetime | None = None,
) -> Repair:
    """Merge one point's duplicates, matching names case-insensitively. Nothing is renamed."""
    candidates = register.points_named([project], [point])
    plan = _build_plan(
        register, EXACT, selection.by_name, project, point, among=candidates
    )
    return execute(register, plan, commit=commit, at=at)


def merge_aliases(
    register: Register,
    projects: selection.Aliases,
    names: selection.Aliases,
    canonical_project: str,
    canonical_point: str,
    *,
    commit: bool = False,
    at: datetime | None = None,
) -> Repair:
    """Merge one point across the listed aliases, delete its duplicate rows and rename it."""
    selector_args = projects, names, canonical_project, canonical_point
    candidates = register.points_named(
        selection.parse_aliases(projects), selection.parse_aliases(names)
    )
    plan = _build_plan(
        register, ALIASES, selection.by_aliases, *selector_args, among=candidates
    )
    return execute(register, plan, commit=commit, at=at)


def merge_patterns(
    register: Register,
    projects: Sequence[str],
    names: Sequence[str],
    canonical_project: str,
    canonical_point: str,
    *,
    commit: bool = False,
    at: datetime | None = None,
) -> Repair:
    """Merge pattern matches into one point and rename it. Losers without children are also deleted."""
    selector_args = projects, names, canonical_project, canonical_point
    plan = _build_plan(register, PATTERNS, selection.by_patterns, *selector_args)
    return execute(register, plan, commit=commit, at=at)


def merge_all(
    register: Register,
    *,
    commit: bool = False,
    at: datetime | None = None,
    on_error: OnError = OnError.SKIP,
) -> Repair:
    """Merge every group of points sharing a match key. This operation is idempotent."""
    return execute(
        register, plan_all(register), commit=commit, at=at, on_error=on_error
    )


def merge_by_alias_rules(
    register: Register,
    rules: DataFrame,
    *,
    commit: bool = False,
    at: datetime | None = None,
    on_error: OnError = OnError.SKIP,
) -> Repair:
    """Apply a table of `merge_aliases` rules in bulk. All overlapping rules fail."""
    plan = plan_alias_rules(register, rules)
    return execute(register, plan, commit=commit, at=at, on_error=on_error)


def merge_by_pattern_rules(
    register: Register,
    rules: DataFrame,
    *,
    commit: bool = False,
    at: datetime | None = None,
    on_error: OnError = OnError.SKIP,
) -> Repair:
    """Apply a table of `merge_patterns` rules in bulk. All overlapping rules fail.

    Patterns that can never match do not stop the run; they are written alongside the report.
    """
    plan = plan_pattern_rules(register, rules)
    findings = {"invalid_patterns": invalid_patterns(rules)}
    return execute(
        register, plan, commit=commit, at=at, on_error=on_error, findings=findings
    )


def merge_clusters(
    register: Register,
    clusters: DataFrame,
    *,
    commit: bool = False,
    at: datetime | None = None,
    on_error: OnError = OnError.SKIP,
) -> Repair:
    """Merge identity or learned clusters, treating each as an alias rule that lists its points."""
    plan = _build_plan(register, ALIASES, selection.by_clusters, clusters)
    return execute(register, plan, commit=commit, at=at, on_error=on_error)


def points_after_patterns(
    register: Register, rules: DataFrame
) -> tuple[RepairPlan, DataFrame]:
    """Return the rules' plan and the resulting points, written to `RENAMED_POINTS` in a new run.

    The patterns policy does not validate occupations, so they are not read and their counts in the
    plan are zero. Nothing is published; use `merge_by_pattern_rules` to reassign them and publish.
    """
    points = register.roles.as_points(register.points)
    draft = register.draft()
    empty_occupations = select_as(points, "globalid", "parentglobalid").limit(0)
    plan = plan_repair(
        selection.by_pattern_rules(points, rules), empty_occupations, PATTERNS
    )
    plan = replace(plan, groups=draft.write("report", plan.groups))
    updated_points = apply_parent_edits(
        register.points, changes_from_plan(plan).edits, register.roles
    )
    return plan, draft.write(RENAMED_POINTS, updated_points)


def plan_all(register: Register) -> RepairPlan:
    """Build the repair plan for `merge_all`."""
    return _build_plan(register, EXACT, selection.duplicates)


def plan_alias_rules(register: Register, rules: DataFrame) -> RepairPlan:
    """Build the repair plan for `merge_by_alias_rules`."""
    return _build_plan(register, ALIASES, selection.by_alias_rules, rules)


def plan_pattern_rules(register: Register, rules: DataFrame) -> RepairPlan:
    """Build the repair plan for `merge_by_pattern_rules`."""
    return _build_plan(register, PATTERNS, selection.by_pattern_rules, rules)


def execute(
    register: Register,
    plan: RepairPlan,
    *,
    commit: bool = False,
    at: datetime | None = None,
    on_error: OnError = OnError.SKIP,
    findings: Mapping[str, DataFrame] | None = None,
    state: Mapping[str, Any] | None = None,
) -> Repair:
    """Execute a plan, writing `findings` alongside the report and saving `state` on commit."""
    on_error = OnError(on_error)
    groups = (
        _cancel_failed_projects(plan)
        if on_error is OnError.CANCEL_PROJECT
        else plan.groups
    )
    draft = register.draft()
    draft.write_all({"report": groups, **(findings or {})})
    plan = replace(plan, groups=draft.read("report"))
    if on_error is OnError.RAISE:
        raise_on_failure(plan, draft.folder)

    published = register
    if commit and not plan.applied.isEmpty():
        published = commit_changes(
            register, draft, changes_from_plan(plan), at, **(state or {})
        )
    elif commit and state:
        published = register.at(draft.publish(**state))
    return Repair(plan, register, published, draft.folder)


def raise_on_failure(plan: RepairPlan, folder: str) -> None:
    """Raise `RepairError` with a failure count and examples if any group failed validation."""
    failed_groups = failures(plan).select(*plan.keys, "message")
    if examples := failed_groups.take(FAILURES_SHOWN):
        raise RepairError(
            f"{failed_groups.count()} groups failed a check, such as {[tuple(row) for row in examples]}; "
            f"nothing was changed, and the report is in {folder}"
        )


def project_outcomes(repair: Repair) -> DataFrame:
    """Return per-project totals for a `merge_all` run with `OnError.CANCEL_PROJECT`."""
    failed_count = F.count_if(~F.col("status").isin(OK, CANCELLED))
    project_totals = repair.report.groupBy(F.col("project_key").alias("projeto")).agg(
        F.when(failed_count == 0, "committed").otherwise(CANCELLED).alias("outcome"),
        F.count("*").alias("duplicate_groups"),
        failed_count.alias("failed_groups"),
        F.sum("rows_deleted").alias("rows_deleted"),
        F.sum("children_moved").alias("children_moved"),
    )
    remaining_points = repair.points.select(
        folded(repair.register.roles.project).alias("projeto")
    )
    return project_totals.join(
        count_by(remaining_points, "projeto", "points_after"), "projeto"
    )


def _build_plan(
    register: Register,
    policy: Policy,
    selector: Callable[..., selection.Selection],
    *selector_args: Any,
    among: DataFrame | None = None,
) -> RepairPlan:
    """Build a repair plan. `among` narrows the points scanned and must contain every member."""
    roles = register.roles
    roles.check(register.points, register.occupations)
    points = roles.as_points(register.points)
    groups = selector(
        points if among is None else roles.as_points(among), *selector_args
    )
    groups = replace(groups, points=points, first_rows=first_rows(register))
    return plan_repair(groups, roles.as_occupations(register.occupations), policy)


def _cancel_failed_projects(plan: RepairPlan) -> DataFrame:
    if "project_key" not in plan.keys:
        raise ValueError(
            "a rule may span projects, so only merge_all can cancel by project"
        )
    groups = plan.settled().groups
    passed = F.col("status") == OK
    failed_projects = (
        groups.where(~passed)
        .select("project_key", F.lit(True).alias("spoilt"))
        .distinct()
    )
    status = F.when(passed & F.col("spoilt"), CANCELLED).otherwise(F.col("status"))
    return with_status(
        skew_join(groups, failed_projects, "project_key", "left"), status
    ).drop("spoilt")
