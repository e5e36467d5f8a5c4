"""Query wrappers for streaming jobs. Each replays the input tables and returns the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onemark.sources.register import Register
from onemark.streaming import edits, merge, registrations
from onemark.streaming.feeds import replay

_EDITS_REPLAY_OPTIONS = {"tables": ["point_edits"], "arrival": "received_at"}
_POINTS_REPLAY_OPTIONS = {"tables": ["bases_history"], "arrival": "gdb_from_date"}
_HISTORIES_REPLAY_OPTIONS = {
    "tables": ["bases_history", "occupations_history"],
    "arrival": "gdb_from_date",
}


def stream_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate report, updated as edits create, rename and delete points."""
    register = Register.open(spark, data_dir)
    create_writer = partial(edits.track_duplicate_groups, points=register.points)
    return edits.duplicate_groups(
        replay(register, create_writer, **_EDITS_REPLAY_OPTIONS)
    )


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every edited point, including deleted points."""
    register = Register.open(spark, data_dir)
    return edits.point_states(
        replay(register, edits.track_point_states, **_EDITS_REPLAY_OPTIONS)
    )


def stream_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from the edit feed, handling out-of-order edits."""
    register = Register.open(spark, data_dir)
    return edits.versions(
        replay(register, edits.track_versions, **_EDITS_REPLAY_OPTIONS)
    )


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total edits and late arrivals from offline crews per day and project."""
    register = Register.open(spark, data_dir)
    return edits.activity(
        replay(register, edits.track_activity, **_EDITS_REPLAY_OPTIONS)
    )


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final loser-to-survivor mapping from streaming deduplication."""
    register = Register.open(spark, data_dir)
    return merge.losers(
        replay(register, merge.track_merges, **_HISTORIES_REPLAY_OPTIONS)
    )


def stream_link_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each point's first occupation was on time, late or missing."""
    register = Register.open(spark, data_dir)
    return registrations.link_statuses(
        replay(register, registrations.track_links, **_HISTORIES_REPLAY_OPTIONS)
    )


def stream_registration_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated form submissions that register the same point again within minutes."""
    register = Register.open(spark, data_dir)
    return registrations.bursts(
        replay(register, registrations.track_bursts, **_POINTS_REPLAY_OPTIONS)
    )
