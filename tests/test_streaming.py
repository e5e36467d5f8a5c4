"""Test streaming jobs across micro-batches: late-arriving data, restarts and crash recovery."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from onemark import OnemarkError
from onemark.history.edits import QUARANTINE
from onemark.sources.compaction import compact_tables
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.streaming import edits, merge, registrations
from onemark.streaming.feeds import read_feed
from onemark.streaming.tables import PartitionedStateTable, GroupedResult
from tests.tables import (
    make_arrow_table,
    day,
    make_edit,
    make_df,
    point,
    make_occupations,
    values,
)
from tests.work import measure_job


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the feed, run the job from its checkpoint, and return the output snapshot."""
    file_ids = count()

    def run(build_stream, **tables):
        for name, rows in tables.items():
            table_dir = tmp_path / "feed" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{next(file_ids)}.parquet"
            )
        feeds = [read_feed(spark, str(tmp_path / "feed"), name) for name in tables]
        build_stream(*feeds, str(tmp_path / "out")).trigger(
            availableNow=True
        ).start().awaitTermination()
        return Snapshot.open(spark, str(tmp_path / "out"))

    return run


def make_numbered_point(row_id, *point_args):
    return point(*point_args, row_id=row_id, objectid=row_id)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(deliver, monkeypatch, published):
    original_publish = DraftSnapshot.publish

    def failing_publish(draft, **state):
        if published:
            original_publish(draft, **state)
        raise OSError("a made-up power cut")

    first_batch = [make_edit(2, "delete", 5), make_edit(9, "UPDATE", 6)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DraftSnapshot, "publish", failing_publish)
        deliver(edits.track_point_states, point_edits=first_batch)

    snapshot = deliver(
        edits.track_point_states, point_edits=[make_edit(1, "insert", 4), *first_batch]
    )
    state = values(
        edits.point_states(snapshot), "nome_ponto", "deleted", "last_edit_id", "edits"
    )
    assert state == Counter([(None, True, 2, 2)])
    assert values(snapshot.read(QUARANTINE), "edit_id", "reason") == Counter(
        [(9, "unknown_op")]
    )


def test_late_edit_updates_end_date_of_previous_version(deliver):
    def run_batch(*batch):
        snapshot = deliver(edits.track_versions, point_edits=batch)
        return values(edits.versions(snapshot), "edit_id", "closed_at")

    assert run_batch(make_edit(1, "insert", 1), make_edit(3, "delete", 9)) == Counter(
        [(1, day(9))]
    )
    assert run_batch(make_edit(2, "update", 5), make_edit(1, "insert", 1)) == Counter(
        [(1, day(5)), (2, day(9))]
    )
    with pytest.raises(OnemarkError, match="belongs to the stream job versions"):
        deliver(edits.track_activity, point_edits=[])


def test_duplicate_group_is_added_then_removed_after_rename(deliver, register):
    points = register([point("A")]).points

    def run_batch(*batch):
        snapshot = deliver(
            lambda feed, output: edits.track_duplicate_groups(feed, output, points),
            point_edits=batch,
        )
        return values(edits.duplicate_groups(snapshot))

    assert run_batch(make_edit(1, "insert", 1, objectid=2)) == Counter(
        [("1332", "MR43", 2)]
    )
    assert not run_batch(
        make_edit(3, "update", 9, name="other"), make_edit(2, "update", 5)
    )


def test_late_registration_merges_two_bursts(deliver):
    start = datetime(2024, 1, 1)

    def run_batch(*minute_offsets):
        rows = [
            point("A", objectid=n, created_date=start + timedelta(minutes=n))
            for n in minute_offsets
        ]
        snapshot = deliver(registrations.track_bursts, bases_history=rows)
        return values(registrations.bursts(snapshot), "records")

    assert run_batch(0, 1, 21, 22) == Counter([2, 2])
    assert run_batch(11) == Counter([5])


def test_streaming_repair_updates_merges_as_rows_arrive(deliver):
    def run_batch(points, parent_ids=""):
        occupations = make_occupations(*parent_ids)
        return deliver(
            merge.track_merges, bases_history=points, occupations_history=occupations
        )

    def get_survivor_map(snapshot):
        return dict(
            merge.losers(snapshot).select("globalid", "survivor_globalid").collect()
        )

    blocked_snapshot = run_batch(
        [
            make_numbered_point(1, "A", 5),
            make_numbered_point(2, "B", 6),
            make_numbered_point(3, "B", 6, "other"),
        ],
        "A",
    )
    assert get_survivor_map(blocked_snapshot) == {}
    assert get_survivor_map(run_batch([], "B")) == {"B": "A"}

    new_survivor_snapshot = run_batch([make_numbered_point(4, "C", 1)])
    assert get_survivor_map(new_survivor_snapshot) == {"A": "C", "B": "C"}
    assert values(
        merge.read_repaired_points(new_survivor_snapshot), "row_id"
    ) == Counter([3, 4])
    assert values(
        merge.read_repaired_occupations(new_survivor_snapshot), "parentglobalid"
    ) == Counter("CC")

    # The new point shares no key with the group, but it puts B's other row in a conflicting group.
    assert get_survivor_map(run_batch([make_numbered_point(5, "D", 7, "other")])) == {}


def test_restate_handles_deleted_and_reinserted_rows(spark, tmp_path):
    table = GroupedResult("t", ["g"])
    snapshot = Snapshot.open(spark, str(tmp_path))
    first_row = ("x", 1, 1)
    second_row = ("x", 2, 1)
    updated_row = ("x", 2, None)
    other_group_row = ("y", 1, 1)
    batches = [
        [other_group_row],
        [first_row, second_row],
        [updated_row],
        [first_row, updated_row],
        [],
    ]
    for group, rows in zip("yxxxx", batches):
        draft = snapshot.draft()
        affected_groups = make_df(spark, [(group,)], "g string")
        table.restate(
            draft, affected_groups, make_df(spark, rows, "g string, k long, v long")
        )
        snapshot = draft.publish()
        assert values(table.read(snapshot)) == Counter({other_group_row, *rows})


def test_lookup_prunes_partitions_before_and_after_compaction(spark, tmp_path):
    table = PartitionedStateTable("t", ["id"])
    snapshot = Snapshot.open(spark, str(tmp_path))
    for _ in range(3):
        draft = snapshot.draft()
        table.add(draft, spark.range(5000, numPartitions=1))
        snapshot = draft.publish()
    compacted = compact_tables(snapshot)
    keys = make_df(spark, [(7,)], "id int")
    assert len(compacted.parts("t")) == 1
    for source_snapshot in (snapshot, compacted):
        assert values(table.matching(source_snapshot, keys), "id") == {7: 3}
        assert (
            measure_job(spark, table.matching(source_snapshot, keys).collect).read
            < 2000
        )
        assert table.read(source_snapshot).count() == 15_000
        assert table.matching(source_snapshot, keys.limit(0)).isEmpty()


def test_single_row_repair_batch_avoids_full_scan(spark, deliver, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    points = [make_numbered_point(n, f"P{n:x}" * 4, 1, f"N{n}") for n in range(2000)]
    occupations = make_occupations(*[p["globalid"] for p in points], "new")
    deliver(merge.track_merges, bases_history=points, occupations_history=occupations)

    batch = {
        "bases_history": [make_numbered_point(9999, "new", 2, "N7")],
        "occupations_history": [],
    }
    metrics = measure_job(spark, lambda: deliver(merge.track_merges, **batch))
    assert 0 < metrics.read < 0.6 * len(points)
    assert values(merge.losers(metrics.result), "row_id", "survivor_row_id") == Counter(
        [(9999, 7)]
    )


@pytest.mark.parametrize("job", ["point_states", "activity", "duplicate_groups"])
def test_state_store_jobs_read_only_current_batch(spark, deliver, register, job):
    build_stream = getattr(edits, f"track_{job}")
    if job == "duplicate_groups":
        build_stream = partial(
            build_stream, points=register([point("A", objectid=0)]).points
        )
    initial_edits = [make_edit(n, "insert", 2, objectid=n) for n in range(1, 3001)]
    deliver(build_stream, point_edits=initial_edits)

    batch = [
        make_edit(-n, "delete", 3, objectid=30 * n) for n in range(1, 101)
    ] + initial_edits[:1] * 100
    metrics = measure_job(spark, lambda: deliver(build_stream, point_edits=batch))
    assert len(batch) <= metrics.read <= 3 * len(batch)
    columns, expected = {
        "point_states": (["deleted", "edits"], {(False, 1): 2900, (True, 2): 100}),
        "activity": (["inserts", "deletes"], {(3000, 0): 1, (0, 100): 1}),
        "duplicate_groups": (["quantidade"], {2901: 1}),
    }[job]
    assert values(getattr(edits, job)(metrics.result), *columns) == expected
