"""Streaming deduplication of points and their occupations.

Input rows are stored unchanged, alongside a loser-to-survivor mapping, so a repair can be revised:
an older point replaces the survivor, and a row that fails validation reverts its group's merge.

A merge decision depends on all points with a name and on other names that share their ids, which is
too much for one state store entry. Points are therefore partitioned by match key, and id references
by id. Each batch reads only the partitions it can affect and never scans the occupations.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onemark.functions.names import KEY, match_key
from onemark.functions.validity import current_view
from onemark.operators.joins import select_as, count_by, anti_join, stack
from onemark.operators.parallel import run_concurrently
from onemark.plans.plan import plan_repair
from onemark.plans.policy import EXACT
from onemark.plans.selection import duplicates
from onemark.repair.apply import reparent_child_rows
from onemark.schemas import POINT_IDENTITY
from onemark.sources.sink import create_batch_writer
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import materialize
from onemark.streaming.tables import PartitionedStateTable, GroupedResult

_LOSERS = GroupedResult("losers", KEY)
_POINTS = PartitionedStateTable("points", KEY)
# Each row either maps an id to a match key or counts the `children` it received in one batch.
_ID_REFERENCES = PartitionedStateTable("id_mentions", ["globalid"])
_ID_COLUMNS = ["row_id", "objectid", "globalid", "survivor_row_id", "survivor_globalid"]


def track_merges(
    point_history: DataFrame, occupation_history: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain the loser-to-survivor mapping, matching a bulk repair of all rows seen so far."""
    streams = {"points": point_history, "occupations": occupation_history}
    events = stack(
        current_view(stream).select(F.struct("*").alias(name))
        for name, stream in streams.items()
    )

    def process_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        affected_keys = _find_affected_keys(draft, *_append_batch(draft, batch_df))
        points = materialize(
            _POINTS.matching(draft, affected_keys).select(*POINT_IDENTITY), "points"
        )
        id_refs = materialize(_ID_REFERENCES.matching(draft, points), "mentions")
        # Also plan groups that share an id with an affected group, as the overlap check needs them.
        overlapping_keys = materialize(
            anti_join(id_refs.select(KEY).dropna(), affected_keys).distinct(), "rivals"
        )
        members = duplicates(
            points.union(
                _POINTS.matching(draft, overlapping_keys).select(points.columns)
            )
        )
        child_counts = id_refs.select(
            F.col("globalid").alias("parentglobalid"), "children"
        ).dropna()
        plan = plan_repair(members, child_counts, EXACT, weight="children").only(
            affected_keys
        )
        losers_df = plan.with_claims(plan.losers).withColumnRenamed(
            "children", "children_moved"
        )
        _LOSERS.restate(
            draft, affected_keys, losers_df.select(*_ID_COLUMNS, "children_moved", *KEY)
        )

    return create_batch_writer("merges", events, output, process_batch)


def losers(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_merges`: each loser in a repaired group and its survivor."""
    return _LOSERS.read(snapshot).drop(*KEY)


def read_repaired_points(snapshot: Snapshot) -> DataFrame:
    """Read the points as of the snapshot, excluding losers."""
    return (
        _POINTS.read(snapshot).drop(*KEY).join(losers(snapshot), "row_id", "left_anti")
    )


def read_repaired_occupations(snapshot: Snapshot) -> DataFrame:
    """Read the occupations as of the snapshot, reparented from losers to their survivors."""
    parent_mapping = losers(snapshot).select("globalid", "survivor_globalid")
    return reparent_child_rows(
        snapshot.read("occupations"),
        parent_mapping.toDF("parentglobalid", "new_parent"),
    )


def _append_batch(
    draft: DraftSnapshot, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a batch and return the keys with new points and the ids with new child rows."""
    points, occupations = (
        batch_df.where(F.isnotnull(name)).select(f"{name}.*")
        for name in ("points", "occupations")
    )
    points = points.withColumns(match_key())
    parent_ids = select_as(occupations, "parentglobalid", "globalid").dropna()
    id_keys = points.select("globalid", *KEY).dropna().distinct()
    append_tasks = [
        partial(_POINTS.add, draft, points),
        partial(
            _ID_REFERENCES.add,
            draft,
            stack([id_keys, count_by(parent_ids, "globalid", "children")]),
        ),
        partial(draft.append, "occupations", occupations),
    ]
    points, id_refs, _ = run_concurrently(draft.spark, append_tasks)
    return points.select(KEY).dropna(), id_refs.dropna(subset="children").select(
        "globalid"
    )


def _find_affected_keys(
    draft: DraftSnapshot, batch_keys: DataFrame, batch_parent_ids: DataFrame
) -> DataFrame:
    """Return the match keys whose merge decision a batch can change.

    These are the keys with a new point or occupation, plus any that share an id with a key that
    has a new point, since that key may now form a duplicate group that overlaps with them.
    """
    ids = _POINTS.matching(draft, batch_keys).select("globalid").union(batch_parent_ids)
    related_keys = _ID_REFERENCES.matching(draft, ids).select(KEY).dropna()
    return materialize(related_keys.union(batch_keys).distinct(), "keys")
