"""Select each group's survivor and validate that the group can be repaired.

The number of scans and shuffles is independent of the number of groups, and no step collects a
group in one task: survivors come from an aggregation, and occupations are counted before joining.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import age_sort_key
from onemark.functions.labels import alias_columns
from onemark.functions.names import KEY
from onemark.operators.joins import semi_join, skew_join, stack, with_group_aggregates
from onemark.plans.policy import EXACT, OK, Policy, differs_from_survivor, failure_sizes
from onemark.plans.selection import Selection, duplicates
from onemark.sources.workspace import materialize

SURVIVOR = ["survivor_row_id", "survivor_objectid", "survivor_globalid"]


@dataclass(frozen=True)
class RepairPlan:
    """The result of evaluating a repair policy against a selection.

    Attributes:
        keys: The columns that identify a group in `members`, `claims` and `groups`.
        points: All current points.
        members: One row per group and point, with the survivor's IDs.
        claims: One row per group and `claim` key, with the statistics needed for validation.
        groups: One row per group, with its status and repair totals.
    """

    policy: Policy
    keys: list[str]
    points: DataFrame
    members: DataFrame
    claims: DataFrame
    groups: DataFrame

    @property
    def applied(self) -> DataFrame:
        """The groups that passed every check."""
        return self.groups.where(F.col("status") == OK)

    @property
    def applied_members(self) -> DataFrame:
        """The members of the groups that passed every check."""
        return skew_join(
            self.members, self.applied.select(self.keys), self.keys, "left_semi"
        )

    @property
    def losers(self) -> DataFrame:
        """The non-survivors of the groups that passed every check."""
        return self.applied_members.where(self.policy.is_loser())

    def settled(self) -> RepairPlan:
        """Return a copy with `groups` materialized, so repeated reads do not rerun the checks."""
        return replace(self, groups=materialize(self.groups, "groups"))

    def only(self, keys: DataFrame) -> RepairPlan:
        """Return a copy filtered to the groups with the given keys."""
        return replace(self, groups=self.groups.join(keys, self.keys, "left_semi"))

    def with_claims(self, members: DataFrame) -> DataFrame:
        """Join each member to the statistics for its claim key."""
        claim_stats = self.claims.drop("globalid", *SURVIVOR)
        return skew_join(
            members.withColumn("claim", claim_key()), claim_stats, [*self.keys, "claim"]
        )


def claim_key() -> Column:
    """Build the key used to detect group overlaps: `globalid`, or `row_id` if that is null."""
    id_key = F.concat(F.lit("id "), F.col("globalid").cast("string"))
    return F.coalesce(id_key, F.concat(F.lit("row "), F.col("row_id").cast("string")))


def count_reparented_children() -> Column:
    """Sum a group's `children` whose foreign key changes: those not under the survivor's ID."""
    return F.sum(F.when(differs_from_survivor("globalid"), F.col("children")))


def plan_repair(
    selection: Selection, occupations: DataFrame, policy: Policy, weight: str = "1"
) -> RepairPlan:
    """Plan the repair of every selected group against the same unmodified tables.

    If the occupations are pre-aggregated by parent, `weight` names the count column.
    """
    members = materialize(elect_survivors(selection), "members")
    claims = _build_claims(selection, members, occupations, policy, weight)
    groups = assess_groups(claims, selection, policy)
    return RepairPlan(policy, selection.keys, selection.points, members, claims, groups)


def plan_due_groups(
    points: DataFrame, occupations: DataFrame, due_keys: DataFrame
) -> RepairPlan:
    """Plan the exact repair of the match keys in `due_keys`, with the same statuses as a full run.

    The only other groups evaluated are those sharing an ID with them, for the overlap check.
    `due_keys` is read several times, so it should be materialized.
    """
    selection = duplicates(points)
    due_ids = semi_join(selection.members, due_keys).select("globalid")
    overlapping_keys = semi_join(selection.members, due_ids).select(KEY)
    members = semi_join(selection.members, due_keys.unionByName(overlapping_keys))
    plan = plan_repair(
        replace(selection, members=members, sparse=True), occupations, EXACT
    )
    return plan.only(due_keys)


def elect_survivors(selection: Selection) -> DataFrame:
    """Return each member with the IDs of its group's survivor, the oldest point."""
    members = (
        materialize(selection.members, "selected")
        if selection.sparse
        else selection.members
    )
    sort_key = age_sort_key("globalid")
    if selection.first_rows is not None:
        members = members.join(selection.first_rows, "row_id", "left")
        sort_key = age_sort_key(
            "row_id", "globalid", stored_as=F.coalesce("first_row_id", "row_id")
        )
    survivor = F.min(sort_key)
    ids = {column: survivor[column.removeprefix("survivor_")] for column in SURVIVOR}
    has_duplicates = F.count("*") > 1 if selection.rules is None else None
    return with_group_aggregates(
        members, selection.keys, ids, where=has_duplicates
    ).drop("first_row_id")


def assess_groups(claims: DataFrame, selection: Selection, policy: Policy) -> DataFrame:
    """Return one row per group with its status, failure counts, and delete and move totals."""
    non_survivors = F.col(f"other_{policy.identity}s")
    children = F.col("children")
    # Count non-survivors at the grain of the policy's identity column: per record or per ID.
    identity_count = (
        non_survivors
        if policy.identity == "objectid"
        else F.least(non_survivors, F.lit(1))
    )
    totals = {
        "members": F.sum("rows"),
        "distinct_ids": F.count("globalid"),
        "null_ids": F.count_if(F.isnull("globalid")),
        "occupations": F.sum(children),
        "rows_deleted": (
            F.sum("holders") - 1 if policy.purges_copies else F.sum(non_survivors)
        ),
        "children_moved": F.sum(F.when(non_survivors > 0, children)),
        "children_gained": count_reparented_children(),
    }
    check_metrics = {
        "contested": F.sum(F.when(F.col("contested"), F.col("rows"))),
        "losers": F.sum(non_survivors),
        "childless_losers": F.sum(F.when(children == 0, identity_count)),
        "shared_loser_ids": F.count_if(non_survivors > 1),
        "loser_links": F.try_sum(F.try_multiply(non_survivors, children)),
    }
    groups = claims.groupBy(*selection.keys, *SURVIVOR).agg(
        *alias_columns(totals | check_metrics)
    )
    if selection.rules is not None:
        groups = selection.rules.join(groups, selection.keys, "left")
    assessed = groups.fillna(0, [*totals, *check_metrics]).withColumn(
        "status", policy.status()
    )
    return with_status(assessed.withColumns(failure_sizes()), F.col("status")).drop(
        *check_metrics
    )


def with_status(groups: DataFrame, status: Column) -> DataFrame:
    """Set each group's status, zeroing its delete and move totals unless the status is `OK`."""
    is_ok = F.col("status") == OK
    totals = {
        total: F.when(is_ok, F.col(total)).otherwise(0)
        for total in ("rows_deleted", "children_moved")
    }
    return groups.withColumn("status", status).withColumns(totals)


def _build_claims(
    selection: Selection,
    members: DataFrame,
    occupations: DataFrame,
    policy: Policy,
    weight: str,
) -> DataFrame:
    """Aggregate members by group and claim key, and join the table-wide statistics for each key.

    A key is `contested` if it appears in multiple groups. `children` counts the occupations that
    reference it, and `holders` counts all points with that ID, if the policy needs them.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("children", "holders")]
    id_refs = occupations.selectExpr(
        "parentglobalid AS globalid", f"{weight} AS children", "0 AS holders"
    )
    if policy.purges_copies:
        id_refs = id_refs.union(selection.points.selectExpr("globalid", "0", "1"))
    if selection.sparse:
        # If the ID set is small enough to broadcast, the optimizer pushes this filter down to the scans.
        ids = members.select("globalid").distinct()
        id_refs = (
            id_refs.groupBy("globalid")
            .agg(*count_aggs)
            .join(ids, "globalid", "left_semi")
        )
    group_col = "survivor_row_id" if selection.rules is None else "rule_id"
    member_refs = members.selectExpr(
        group_col, "row_id", "globalid", "0 AS children", "0 AS holders"
    )
    claim_stats = (
        stack([member_refs, id_refs])
        .groupBy(claim_key().alias("claim"))
        .agg((F.min(group_col) != F.max(group_col)).alias("contested"), *count_aggs)
        .where(F.isnotnull("contested"))
    )
    claims = members.groupBy(
        *selection.keys, *SURVIVOR, claim_key().alias("claim"), "globalid"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(differs_from_survivor("objectid")).alias("other_objectids"),
        F.count_if(differs_from_survivor("globalid")).alias("other_globalids"),
    )
    return skew_join(claims, claim_stats, "claim")
