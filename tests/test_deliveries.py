"""Test that deliveries can be retried after any failure and that backdated commits are rejected."""

from collections import Counter
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from onemark import OnemarkError, RepairError, merge_all
from onemark.history.edits import QUARANTINE
from onemark.history.ingest import ingest
from onemark.history.journal import MERGED_RECORDS, MOVES
from onemark.history.upkeep import process_delivery
from onemark.sources.snapshots import DraftSnapshot
from tests.tables import (
    make_chained_register,
    day,
    make_edit,
    point,
    make_occupations,
    values,
)


class SimulatedFailure(Exception):
    """Raised to inject a failure during a commit."""


@pytest.fixture
def start(register):
    """Return a factory for a register in which B was previously merged into A."""
    reparented_rows = [{"objectid": 1, "parentglobalid": "B", "gdb_to_date": day(2)}]
    reparented_rows += [{"objectid": 1, "parentglobalid": "A", "gdb_from_date": day(2)}]
    return lambda: register(
        [point("A"), point("C", 3, "other")], [*reparented_rows, *make_occupations("C")]
    )


@pytest.fixture
def delivery(register):
    """Return edits and occupations that exercise every delivery step."""
    source = register(
        occupations=[
            row | {"row_id": n, "objectid": n}
            for n, row in enumerate(make_occupations(*"BC"), 8)
        ],
        point_edits=[
            make_edit(1, "update", 5, 2) | point("C", 3),
            make_edit(2, "garbled", 5),
        ],
    )
    return source.table("point_edits"), source.occupation_history


@pytest.fixture
def cut_power(monkeypatch):
    """Return a runner that fails a job just before or just after its first commit is published."""
    original_publish = DraftSnapshot.publish

    def run_with_failure(job, fail_after_publish=True):
        def failing_publish(draft, **state):
            if fail_after_publish:
                original_publish(draft, **state)
            raise SimulatedFailure

        with monkeypatch.context() as patch, suppress(SimulatedFailure):
            patch.setattr(DraftSnapshot, "publish", failing_publish)
            return job()

    return run_with_failure


def collect_tables(register):
    table_names = [
        "bases_history",
        "occupations_history",
        QUARANTINE,
        MOVES,
        MERGED_RECORDS,
    ]
    return {
        name: values(register.table(name).drop("committed_at")) for name in table_names
    }


def test_delivery_retried_after_failure_at_each_commit_matches_uninterrupted_run(
    start, delivery, cut_power
):
    expected, target = process_delivery(start(), day(9), *delivery), start()
    assert (
        values(expected.points, "globalid") == Counter("A")
        and expected.snapshot.number == 4
    )
    assert values(expected.occupations, "parentglobalid") == Counter("AAAA")

    for step, fail_after_publish in [
        (1, False),
        (1, True),
        (2, True),
        (3, False),
        (3, True),
        (4, True),
    ]:
        target = make_chained_register(target) if step == 2 else target.reopen()
        assert (
            cut_power(
                lambda: process_delivery(target, day(9), *delivery), fail_after_publish
            )
            is None
        )
    reordered_dfs = [df.repartition(3).select(df.columns[::-1]) for df in delivery]
    recovered = cut_power(
        lambda: process_delivery(target.reopen(), day(9), *reordered_dfs)
    )
    assert collect_tables(recovered) == collect_tables(expected)


def test_different_delivery_is_not_treated_as_retry(start, delivery, cut_power):
    target, (edits_df, occupations_df) = start(), delivery
    cut_power(lambda: process_delivery(target, day(9), edits_df, occupations_df))
    target, other_edits_df = target.reopen(), edits_df.withColumn(
        "nome_ponto", F.lit("renamed")
    )
    for output, commit_time in [
        (target, day(9)),
        (target, day(8)),
        (make_chained_register(target), day(8)),
    ]:
        with pytest.raises(RepairError, match="already written at 2024-01-09"):
            process_delivery(output, commit_time, other_edits_df, occupations_df)
        assert output.reopen().snapshot.number == output.snapshot.number
    with pytest.raises(OnemarkError, match="already has some of these row ids"):
        process_delivery(
            target,
            day(10),
            edits_df,
            occupations_df.withColumn("parentglobalid", F.lit("A")),
        )

    target = process_delivery(target, day(10), other_edits_df)
    assert values(target.points, "nome_ponto") == Counter(["MR43", "renamed"])
    with pytest.raises(RepairError, match="give it a new date"):
        process_delivery(target, day(9), edits_df, occupations_df)
    target = process_delivery(target, day(11), edits_df, occupations_df)
    assert values(target.occupations, "parentglobalid") == Counter("AACC")


def test_appending_rows_without_ids_is_idempotent(register):
    target = register()
    photos_df = register(photos_pano=[{"globalid": "F"}] * 2).table("photos_pano")
    target = target.add_rows({"photos_pano": photos_df})
    for output in (target.reopen(), make_chained_register(target)):
        assert (
            output.add_rows({"photos_pano": photos_df}).table("photos_pano").count()
            == 2
        )
    assert (
        target.add_rows({"photos_pano": photos_df.limit(1)})
        .table("photos_pano")
        .count()
        == 3
    )


@pytest.mark.parametrize("table", ["bases_history", "occupations_history"])
def test_externally_written_row_cannot_be_closed_before_its_start_date(
    register, delivery, table
):
    rows = {
        "bases_history": [point("A"), point("B", 2)],
        "occupations_history": make_occupations(*"AB"),
    }
    rows[table][1]["gdb_from_date"] = day(10)
    target = register(**rows)
    with pytest.raises(RepairError, match=f"a row of {table} began at 2024-01-10"):
        merge_all(target, commit=True, at=day(9))
    with pytest.raises(RepairError, match="already written at 2024-01-10"):
        process_delivery(target, day(9), *delivery)
    assert target.reopen().snapshot.number == 0
    assert values(
        merge_all(target, commit=True, at=day(10)).points, "globalid"
    ) == Counter("A")


def test_mistyped_future_date_does_not_block_deliveries(register):
    target = register([point("A", gdb_from_date=datetime(2924, 1, 1))])
    assert (
        process_delivery(target, day(9), target.table("point_edits")).snapshot.number
        == 2
    )
