"""Streaming jobs that monitor point registrations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onemark.functions.names import KEY, key_display_columns, with_match_key
from onemark.functions.validity import current_view, timestamp_literal, seconds_between
from onemark.operators.joins import skew_join, stack
from onemark.sources.sink import create_batch_writer
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import materialize
from onemark.streaming.tables import PartitionedStateTable, GroupedResult, KeyedResult

CONFIRMATION_WINDOW = timedelta(hours=1)
BURST_GAP = timedelta(minutes=10)

_LINKS = KeyedResult("link_statuses", ["globalid"])
_BURSTS = GroupedResult("bursts", KEY)
_REGISTRATIONS = PartitionedStateTable("registrations", KEY)


def track_links(
    point_history: DataFrame, occupation_history: DataFrame, output: str
) -> DataStreamWriter:
    """Track whether each point's first occupation is `confirmed`, `late` or still `missing`.

    The two streams are unioned and aggregated rather than joined, so the state is two timestamps
    per id regardless of row count, and either side may arrive first.
    """
    time_cols = ["registered_at", "first_occupation_at"]
    events = stack(
        df.select(id_col, "gdb_from_date").toDF("globalid", time_col).dropna()
        for df, id_col, time_col in zip(
            [point_history, occupation_history],
            ["globalid", "parentglobalid"],
            time_cols,
        )
    )
    registered_at, first_occupation_at = map(F.col, time_cols)
    status = (
        F.when(first_occupation_at.isNull(), "missing")
        .when(first_occupation_at - registered_at > CONFIRMATION_WINDOW, "late")
        .otherwise("confirmed")
    )
    statuses = (
        events.groupBy("globalid")
        .agg(*[F.min(time_col).alias(time_col) for time_col in time_cols])
        .where(registered_at.isNotNull())
        .withColumn("status", status)
    )
    return create_batch_writer("links", statuses, output, _LINKS.upsert)


def link_statuses(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_links`."""
    return _LINKS.read(snapshot)


def track_bursts(point_history: DataFrame, output: str) -> DataStreamWriter:
    """Track bursts of registrations of one point, each within `BURST_GAP` of the previous one.

    Session windows would need a watermark. Instead, bursts are recomputed for the match keys in
    each batch, so a late row can extend a burst or merge two.
    """

    def process_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        affected_keys = _REGISTRATIONS.add(draft, batch_df.distinct()).select(KEY)
        affected_df = materialize(
            _REGISTRATIONS.matching(draft, affected_keys), "registrations"
        )
        _BURSTS.restate(draft, affected_keys, find_bursts(affected_df))

    registrations = with_match_key(current_view(point_history)).select(
        *KEY, "created_date", "objectid"
    )
    return create_batch_writer("bursts", registrations.dropna(), output, process_batch)


def bursts(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_bursts`."""
    return _BURSTS.read(snapshot).select(
        *key_display_columns(), "burst_start", "burst_end", "records"
    )


def find_bursts(registrations: DataFrame) -> DataFrame:
    """Find bursts of two or more records among points with a match key and creation date.

    Rows in the same `BURST_GAP` time slot always belong to the same burst. Only the slots are
    sorted, so a task sees at most 144 rows per key per day, however skewed the key is.
    """
    seconds = seconds_between(timestamp_literal(datetime.min), F.col("created_date"))
    slotted_df = registrations.withColumn(
        "slot", F.floor(seconds / BURST_GAP.total_seconds())
    )
    slot_window = Window.partitionBy(KEY).orderBy("slot")
    gap = F.col("first") - F.lag("last").over(slot_window)
    slots = (
        slotted_df.groupBy(*KEY, "slot")
        .agg(F.min("created_date").alias("first"), F.max("created_date").alias("last"))
        .withColumn("opening", F.when(gap.isNull() | (gap > BURST_GAP), F.col("first")))
        .withColumn("burst_start", F.max("opening").over(slot_window))
    )
    return (
        skew_join(slotted_df, slots, [*KEY, "slot"])
        .groupBy(*KEY, "burst_start")
        .agg(
            F.max("last").alias("burst_end"),
            F.count_distinct("objectid").alias("records"),
        )
        .where(F.col("records") > 1)
    )
