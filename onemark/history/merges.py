"""Reconstruct past merges and reattach the occupations they orphaned.

Merges are derived from parent changes in the occupation history and from this library's commit
journal. The journal also covers in-place repairs and merged points that had no occupations.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.audit.links import find_orphaned_occupations
from onemark.functions.labels import alias_columns
from onemark.history.journal import MOVES
from onemark.history.superseding import with_origins
from onemark.history.versions import VERSION_ORDER
from onemark.operators.graph import resolve_chains
from onemark.operators.joins import (
    select_as,
    anti_join,
    bloom_filter_by_keys,
    skew_join,
    stack,
)
from onemark.operators.ordered import with_neighbours
from onemark.repair.commit import write_moves
from onemark.sources.patches import find_rows
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

FORWARDING = "forwarding"


@dataclass(frozen=True)
class Reattachment:
    """Reattachment result: all orphans with their new parents, and the published register."""

    orphans: DataFrame
    register: Register

    @property
    def unresolved(self) -> DataFrame:
        """Orphans that could not be resolved from past merges and need manual review."""
        return self.orphans.where(F.col("status") == "unresolved")


def find_parent_changes(occupation_history: DataFrame) -> DataFrame:
    """Return versions whose parent differs from the previous version's, where both are non-null."""
    dated_versions = occupation_history.dropna(subset="gdb_from_date")
    # Most records never change parent, so filter them out before sorting versions.
    parent_hash = F.xxhash64("parentglobalid")
    records = dated_versions.groupBy("objectid").agg(
        (F.min(parent_hash) != F.max(parent_hash)).alias("moved")
    )
    candidates = bloom_filter_by_keys(
        dated_versions, records.where("moved").select("objectid")
    )
    return (
        with_neighbours(
            candidates,
            ["objectid"],
            F.struct(VERSION_ORDER),
            F.struct("parentglobalid"),
        )
        .select("before.parentglobalid", "parentglobalid", "objectid", *VERSION_ORDER)
        .toDF("from_globalid", "to_globalid", "objectid", *VERSION_ORDER)
        .where(F.col("from_globalid") != F.col("to_globalid"))
    )


def get_known_moves(register: Register) -> DataFrame:
    """Union the journaled moves with the parent changes in externally written versions.

    `committed_at` is null for moves that do not come from the journal.
    """
    history = with_origins(
        register, register.roles.child_table, register.occupation_history
    )
    external_moves = find_parent_changes(history.where(~F.col("is_new")))
    journal = register.published(MOVES)
    if journal is None:
        return external_moves.withColumn(
            "committed_at", F.lit(None).cast("timestamp_ntz")
        )
    return stack(
        [external_moves, journal.withColumnRenamed("moved_at", "gdb_from_date")]
    )


def past_merges(register: Register) -> DataFrame:
    """Aggregate occupation moves by source and target id.

    `kind` is `correction` if the source id is still current, and `merge` otherwise.
    """
    group_keys = ["from_globalid", "to_globalid"]
    aggregations = {
        "occupations": F.count_distinct("objectid"),
        "first_moved_at": F.min("gdb_from_date"),
        "last_moved_at": F.max("gdb_from_date"),
    }
    moves = (
        get_known_moves(register).groupBy(group_keys).agg(*alias_columns(aggregations))
    )
    kind = F.when(F.col("live"), "correction").otherwise("merge").alias("kind")
    return _with_live_flag(moves, "from_globalid", register.points).select(
        *group_keys, kind, *aggregations
    )


def build_forwarding_table(register: Register) -> DataFrame:
    """Map each retired id to its current id by following merges transitively.

    An id's successor is the target of its latest committed merge, falling back to the target of
    its latest occupation move. A chain's status is `resolved` if it ends at a current point,
    `dead_end` if it ends at a retired id with no successor, and `cycle` otherwise.
    """
    points = register.points
    latest_moves = (
        get_known_moves(register)
        .groupBy(F.col("from_globalid").alias("node"))
        .agg(
            F.max_by("to_globalid", F.struct("committed_at", *VERSION_ORDER)).alias(
                "target"
            )
        )
    )
    retired = anti_join(latest_moves, select_as(points, "globalid", "node"))
    successors = materialize(retired, "successors")
    target_points = bloom_filter_by_keys(
        points, select_as(successors, "target", "globalid")
    )
    chains = _with_live_flag(resolve_chains(successors), "end", target_points).join(
        successors, "node"
    )
    status = (
        F.when(F.isnull("end"), "cycle")
        .when(F.col("live"), "resolved")
        .otherwise("dead_end")
    )
    return chains.select("node", "target", status, "end", "hops").toDF(
        "globalid", "successor_globalid", "status", "final_globalid", "hops"
    )


def publish_forwarding_table(register: Register) -> Register:
    """Publish the `FORWARDING` table for downstream systems that still reference retired ids."""
    draft = register.draft()
    draft.write(FORWARDING, build_forwarding_table(register))
    return register.at(draft.publish())


def reattach_orphans(
    register: Register, *, commit: bool = False, at: datetime | None = None
) -> Reattachment:
    """Reassign occupations that reference a merged point to the surviving point.

    With `commit`, rows are updated in place, or written as new versions starting at `at` if given.
    """
    draft = register.draft()
    forwarding = build_forwarding_table(register)
    parent_mapping = (
        draft.write(FORWARDING, forwarding)
        .where(F.col("status") == "resolved")
        .select("globalid", "final_globalid")
        .toDF("parentglobalid", "new_parent")
    )
    orphans = find_orphaned_occupations(register.occupations, register.points)
    orphans = skew_join(orphans, parent_mapping, "parentglobalid", "left").select(
        "row_id",
        "objectid",
        "globalid",
        "parentglobalid",
        F.col("new_parent").alias("new_parentglobalid"),
        F.when(F.isnull("new_parent"), "unresolved")
        .otherwise("reattached")
        .alias("status"),
    )
    orphans = draft.write("orphans", orphans)
    if commit:
        moves = orphans.select(
            "parentglobalid", F.col("new_parentglobalid").alias("new_parent")
        )
        moves = moves.dropna().distinct()
        if not moves.isEmpty():
            table = register.roles.child_table
            parent_ids = moves.select("parentglobalid")
            write_moves(find_rows(register, draft, table, parent_ids), moves, at)
        register = register.at(draft.publish())
    return Reattachment(orphans, register)


def _with_live_flag(df: DataFrame, id_col: str, points: DataFrame) -> DataFrame:
    """Add a `live` column: true if `id_col` matches a current point, otherwise null."""
    live_ids = points.select("globalid", F.lit(True)).toDF(id_col, "live").distinct()
    return skew_join(df, live_ids, id_col, "left")
