"""Independently reconcile the row counts of a committed bulk repair, including attachments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.audit.links import aggregate_child_totals, find_orphaned_occupations
from onemark.errors import RepairError
from onemark.functions.names import KEY, with_match_key
from onemark.operators.joins import count_by, skew_join, stack
from onemark.repair.merge import Repair
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

_GROUP = ["survivor_row_id", "survivor_globalid"]
_PRESERVED_COUNTS = ["occupations", "photos", "attachments"]


def verify_published_repair(repair: Repair) -> DataFrame:
    """Return the pre-repair and published counts for each group repaired by `merge_all`.

    Raises `RepairError` if a group was not reduced to exactly one point, if its occupation, photo
    or attachment count changed, or if the repair orphaned any occupation.
    """
    stages = {"before": repair.before, "after": repair.register}
    groups = repair.plan.applied.select(*KEY, *_GROUP)
    group_keys = [*_GROUP, "stage"]

    def get_members(stage: str, register: Register) -> DataFrame:
        members = skew_join(with_match_key(register.points), groups, KEY)
        return members.select(*_GROUP, F.lit(stage).alias("stage"), "globalid")

    members = materialize(
        stack(get_members(*stage) for stage in stages.items()), "members"
    )
    occupations = stack(
        register.occupations.withColumn("stage", F.lit(stage))
        for stage, register in stages.items()
    )
    parents = members.withColumnRenamed("globalid", "parentglobalid").distinct()
    children = skew_join(occupations, parents, ["stage", "parentglobalid"])
    child_totals = aggregate_child_totals(
        children, group_keys, repair.register.photos, repair.register.attachments
    )
    count_exprs = [
        F.zeroifnull(F.sum(F.when(F.col("stage") == stage, F.col(name)))).alias(
            f"{name}_{stage}"
        )
        for name in ["points", *_PRESERVED_COUNTS]
        for stage in stages
    ]
    totals = count_by(members, group_keys, "points").join(
        child_totals, group_keys, "left"
    )
    group_counts = materialize(totals.groupBy(_GROUP).agg(*count_exprs), "recount")

    before, after = (
        F.array([f"{name}_{stage}" for name in _PRESERVED_COUNTS]) for stage in stages
    )
    if num_invalid := group_counts.where(
        (F.col("points_after") != 1) | (before != after)
    ).count():
        raise RepairError(f"the counts of {num_invalid} repaired groups are wrong")
    orphans_before, orphans_after = (
        find_orphaned_occupations(r.occupations, r.points) for r in stages.values()
    )
    if num_orphaned := orphans_after.join(
        orphans_before, "row_id", "left_anti"
    ).count():
        raise RepairError(f"the repair left {num_orphaned} occupations without a point")
    return group_counts
