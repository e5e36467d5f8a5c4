"""Streaming jobs over the change feed of field edits.

Seen edit ids, each record's latest edit and the running counts are kept in Spark's state store, so
the cost of a micro-batch depends on its own size, not on the amount of history.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from onemark.functions.names import KEY, folded, key_display_columns, report_key
from onemark.functions.validity import timestamp_literal
from onemark.history.edits import (
    EDIT_ORDER,
    OPERATIONS,
    QUARANTINE,
    rejection_reason,
    filter_valid_edits,
)
from onemark.operators.joins import skew_join, stack
from onemark.operators.ordered import with_neighbours
from onemark.schemas import POINT
from onemark.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from onemark.sources.sink import create_batch_writer
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import materialize
from onemark.streaming.tables import PartitionedStateTable, KeyedResult

LATENESS_THRESHOLD = timedelta(hours=1)
VERSIONED_COLUMNS = ("objectid", "globalid", "projeto", "nome_ponto")
# Bucket this many consecutive records into one state entry to avoid a Python call per record.
RECORDS_PER_STATE = 64

_STATES = KeyedResult("point_states", ["objectid"])
_ACTIVITY = KeyedResult("edit_activity", ["edit_day", "projeto"])
_VERSIONS = PartitionedStateTable("point_versions", ["objectid"])
_FIRST_NAMES = "first_names"
_GROUP_CHANGES = "group_changes"


def track_point_states(edits: DataFrame, output: str) -> DataStreamWriter:
    """Upsert each edited record's latest state, and append invalid edits to `QUARANTINE`.

    Deleted records are kept as tombstones, so a late-arriving older edit cannot restore them.
    """
    is_valid = rejection_reason().isNull()
    is_deleted = F.col("op") == "delete"
    # Each invalid edit forms its own group, which is emitted only in the batch it first arrives in.
    grouped_edits = _deduplicate_edits(edits).groupBy(
        F.when(is_valid, F.col("objectid")).alias("_record"),
        F.when(~is_valid, F.col("edit_id")).alias("_invalid"),
    )
    latest_edit = F.max_by(F.struct(edits.columns), F.struct(EDIT_ORDER)).alias("last")

    def write_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        changed_df = materialize(
            batch_df.select("last.*", "edits"), "batch", draft.spark
        )
        invalid_df = changed_df.where(~is_valid).drop("edits")
        draft.append(QUARANTINE, invalid_df.withColumn("reason", rejection_reason()))
        states_df = changed_df.where(is_valid).select(
            "objectid",
            *[
                F.when(~is_deleted, F.col(name)).alias(name)
                for name in POINT
                if name != "objectid"
            ],
            is_deleted.alias("deleted"),
            F.col("edit_id").alias("last_edit_id"),
            "edited_at",
            "edits",
        )
        _STATES.upsert(draft, states_df)

    aggregated_df = grouped_edits.agg(latest_edit, F.count("*").alias("edits"))
    return create_batch_writer("point-states", aggregated_df, output, write_batch)


def point_states(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_point_states`."""
    return _STATES.read(snapshot)


def track_versions(edits: DataFrame, output: str) -> DataStreamWriter:
    """Maintain an SCD Type 2 history, closing each version at the time of the record's next edit.

    A record's versions are recomputed from its earliest edit in the batch onward, so late-arriving
    edits are placed in event-time order.
    """
    columns = [*EDIT_ORDER, "op", *VERSIONED_COLUMNS]

    def write_batch(draft: DraftSnapshot, batch_df: DataFrame) -> None:
        versions_df = materialize(batch_df, "batch", draft.spark)
        if _VERSIONS.name in draft:
            earliest_df = versions_df.groupBy("objectid").agg(
                F.min("edited_at").alias("since")
            )
            stored_df = skew_join(
                _deduplicate_versions(_VERSIONS.matching(draft, versions_df)),
                earliest_df,
                "objectid",
            )
            affected_df = stored_df.where(
                F.isnull("closed_at") | (F.col("closed_at") >= F.col("since"))
            )
            versions_df = versions_df.union(
                materialize(affected_df.select(columns), "affected")
            )
        ordered_df = with_neighbours(
            versions_df, ["objectid"], F.struct(EDIT_ORDER), F.col("edited_at")
        )
        _VERSIONS.add(
            draft, ordered_df.select(*columns, F.col("after").alias("closed_at"))
        )

    new_edits = _deduplicate_edits(filter_valid_edits(edits).select(columns))
    return create_batch_writer("versions", new_edits, output, write_batch)


def versions(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_versions`. A delete closes a version without opening a new one."""
    return (
        _deduplicate_versions(_VERSIONS.read(snapshot).where(F.col("op") != "delete"))
        .withColumnRenamed("edited_at", "valid_from")
        .select("edit_id", *VERSIONED_COLUMNS, "valid_from", "closed_at")
        .withColumn("is_current", F.isnull("closed_at"))
    )


def track_activity(edits: DataFrame, output: str) -> DataStreamWriter:
    """Maintain counts of each operation and of late arrivals, per edit date and project."""
    is_late = F.col("received_at") - F.col("edited_at") > LATENESS_THRESHOLD
    conditions = {f"{op}s": F.col("op") == op for op in OPERATIONS} | {"late": is_late}
    day_and_project = F.col("edited_at").cast("date"), folded("projeto")
    flags_df = filter_valid_edits(edits).select(
        "edit_id", *day_and_project, *conditions.values()
    )
    counts_df = (
        _deduplicate_edits(flags_df.toDF("edit_id", *_ACTIVITY.key, *conditions))
        .groupBy(*_ACTIVITY.key)
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )
    return create_batch_writer("activity", counts_df, output, _ACTIVITY.upsert)


def activity(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_activity`."""
    return _ACTIVITY.read(snapshot)


def track_duplicate_groups(
    edits: DataFrame, output: str, points: DataFrame
) -> DataStreamWriter:
    """Maintain the duplicate report, seeding it from the current `points` on the first run.

    When a record's latest edit changes, its old group's count is decremented and its new group's is
    incremented, so groups never need a full recount.
    """
    is_active = F.col("op") != "delete"
    event_micros = F.timestamp_diff(
        "microsecond", timestamp_literal(datetime.min), "edited_at"
    )
    name_edits = filter_valid_edits(edits).select(
        "objectid",
        event_micros,
        "edit_id",
        *[F.when(is_active, column) for column in report_key().values()],
    )
    names = _initial_name_edits(
        Snapshot.open(edits.sparkSession, output), points
    ).union(name_edits)

    def write_batch(draft: DraftSnapshot, deltas_df: DataFrame) -> None:
        draft.append(
            _GROUP_CHANGES,
            _sum_group_size_deltas(deltas_df).where(F.col("quantidade") != 0),
        )

    return create_batch_writer(
        "duplicate-groups", _compute_group_size_deltas(names), output, write_batch
    )


def duplicate_groups(snapshot: Snapshot) -> DataFrame:
    """Read the output of `track_duplicate_groups`."""
    groups_df = _sum_group_size_deltas(snapshot.read(_GROUP_CHANGES)).where(
        F.col("quantidade") > 1
    )
    return groups_df.select(*key_display_columns(), "quantidade")


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate by `edit_id`, emitting each edit only in the first batch that contains it."""
    return _keep_latest_per_arrow_batch(edits, "edit_id").dropDuplicates(["edit_id"])


def _keep_latest_per_arrow_batch(
    stream: DataFrame, key: str, *order_by: str
) -> DataFrame:
    """Keep only the latest row per key within each Arrow batch.

    This reduces skew: except for aggregations, stateful operators send all rows of a hot key to
    one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(
                [(column, "descending") for column in (key, *order_by)]
            )
            _, latest_indices = np.unique(
                ordered[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield ordered.take(latest_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _deduplicate_versions(stored_df: DataFrame) -> DataFrame:
    """Deduplicate versions, keeping the earliest `closed_at`.

    A version is written again whenever a late edit may have closed it earlier.
    """
    edit_columns = stored_df.drop("closed_at").columns
    return stored_df.groupBy(edit_columns).agg(F.min("closed_at").alias("closed_at"))


def _initial_name_edits(snapshot: Snapshot, points: DataFrame) -> DataFrame:
    """Return the job's initial point names as a stream of edits that sort before all others."""
    if _FIRST_NAMES not in snapshot:
        draft = snapshot.draft()
        names = points.select(
            "objectid", F.lit(-1).cast("long"), "row_id", *report_key().values()
        )
        draft.write(_FIRST_NAMES, names.toDF("objectid", "made", "number", *KEY))
        snapshot = draft.publish()
    stored = snapshot.stored(_FIRST_NAMES)
    reader = snapshot.spark.readStream.schema(stored.schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return stack(map(reader.parquet, stored.paths))


def _compute_group_size_deltas(names: DataFrame) -> DataFrame:
    """Compute group size deltas as each record moves to the group of its latest edit."""

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Apply edits of the form (objectid, event time, sequence number, project, point name)."""
        latest_edits = (
            {edit[0]: tuple(edit) for edit in state.get[0]} if state.exists else {}
        )
        deltas = Counter()
        deltas.subtract(edit[3:] for edit in latest_edits.values())
        for batch in batches:
            for edit in batch.drop(columns="records").itertuples(
                index=False, name=None
            ):
                if edit[:3] > latest_edits.get(edit[0], ())[:3]:
                    latest_edits[edit[0]] = edit
        deltas.update(edit[3:] for edit in latest_edits.values())
        state.update((list(latest_edits.values()),))
        changes = [
            (*key, delta) for key, delta in deltas.items() if delta and None not in key
        ]
        yield pd.DataFrame(changes, columns=[*KEY, "quantidade"])

    return (
        _keep_latest_per_arrow_batch(names, "objectid", "made", "number")
        .withColumn("records", F.expr(f"objectid div {RECORDS_PER_STATE}"))
        .groupBy("records")
        .applyInPandasWithState(
            update_state,
            outputStructType="project_key string, name_key string, quantidade long",
            stateStructType=f"last array<{names.schema.simpleString()}>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def _sum_group_size_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(KEY).agg(F.sum("quantidade").alias("quantidade"))
