"""Journal of the IDs retired and records merged by each commit, for downstream jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.validity import timestamp_literal
from onemark.operators.joins import skew_join, stack
from onemark.sources.patches import Patch
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot

MOVES = "committed_moves"
MERGED_RECORDS = "merged_records"
# Metadata key for the time of the last in-place (unversioned) change.
CHANGED_IN_PLACE = "changed_in_place_at"
# Metadata key for the commit that can be undone; its value is None once that commit is superseded.
CHANGE_LOG = "change_log"


def record_moves(moved: Patch, moves: DataFrame, at: datetime) -> None:
    """Append one row per reparented occupation, and one with a null `objectid` per retired ID."""
    roles = moved.register.roles
    entries = id_mapping = moves.select("parentglobalid", "new_parent").toDF(
        "from_globalid", "to_globalid"
    )
    if roles.record in moved.rows.columns:
        occupations = moved.rows.select(roles.link, roles.record).toDF(
            "from_globalid", "objectid"
        )
        entries = stack(
            [id_mapping, skew_join(occupations, id_mapping, "from_globalid")]
        )
    entries = entries.withColumns(
        {
            "moved_at": timestamp_literal(at),
            "committed_at": timestamp_literal(datetime.now()),
        }
    )
    moved.register.extend(moved.draft, MOVES, entries)


def record_merged(register: Register, draft: DraftSnapshot, edits: DataFrame) -> None:
    """Append the `objectid` of each deleted point, unless a surviving row shares that ID."""
    records = (
        edits.groupBy("objectid")
        .agg(F.every("deleted").alias("merged"))
        .where("merged")
    )
    register.extend(draft, MERGED_RECORDS, records.select("objectid"))
