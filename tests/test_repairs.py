"""Tests for repair invariants: no data loss, atomicity and idempotency."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onemark import (
    OnError,
    RepairError,
    SchemaError,
    merge_all,
    merge_by_alias_rules,
    merge_by_pattern_rules,
    merge_exact,
    undo_last_repair,
)
from onemark.history.superseding import FIRST_ADDED_ROW_ID
from onemark.plans.changes import changes_from_plan, list_changes
from onemark.repair.apply import apply_changes
from onemark.repair.commit import commit_changes
from onemark.repair.merge import execute, plan_all, plan_pattern_rules
from onemark.repair.queries import PART_ROLES
from onemark.repair.resumable import finished_rules, merge_in_batches
from onemark.repair.verify import verify_published_repair
from tests.brute_force import age, current, group_rows, key
from tests.messy import make_messy_tables
from tests.tables import OPEN_END_DATE, day, point, rule, make_occupations, values


def collect_histories(register):
    return values(register.point_history), values(register.occupation_history)


@pytest.fixture
def doubled(register):
    """Two duplicate groups, plus closed versions of one duplicate and its occupation."""
    points = [point("A"), point("B", 2), point("C", 1, "P2"), point("D", 2, "p2")]
    closed_fields = {"objectid": 2, "gdb_to_date": day(5)}
    return register(
        [*points, {**points[1], **closed_fields}],
        [
            *make_occupations(*"ABCD"),
            {"globalid": "O2", "parentglobalid": "B", **closed_fields},
        ],
        alias_rules=[rule("1332", "MR43", "New", None)],
        pattern_rules=[rule(["13%"], ["mr__", "MR\\", None], "New", None)],
    )


@pytest.fixture
def faulty(register):
    """Project X has a sound group and one with a childless loser; project Y has a sound one."""
    keys = [
        ("P1", "X"),
        ("P1", "X"),
        ("P2", "X"),
        ("P2", "x"),
        ("P1", "Y"),
        ("P1", "Y"),
    ]
    return register(
        [point(i, 1, *k) for i, k in zip("ABCDEF", keys)], make_occupations(*"ABCEF")
    )


POINTS = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "P1", " p1", "P2", ""]),
    st.sampled_from([None, "a", "A "]),
    st.sampled_from([1, 2, 0]),
)


@given(st.lists(POINTS, min_size=12, max_size=30))
def test_bulk_repair_keeps_oldest_point_and_all_occupations(register, specs):
    before = register(
        [point(f"B{n}", *fields) for n, (*fields, _) in enumerate(specs)],
        make_occupations(
            *[f"B{n}" for n, (*_, count) in enumerate(specs) for _ in range(count)]
        ),
    )
    points = current(before.source.root)
    occupations = current(before.source.root, "occupations_history")
    parent_ids = {o["parentglobalid"] for o in occupations}
    id_map = {}
    for survivor, *duplicates in group_rows(sorted(points, key=age), key).values():
        if all(duplicate["globalid"] in parent_ids for duplicate in duplicates):
            id_map.update(
                {
                    duplicate["globalid"]: survivor["globalid"]
                    for duplicate in duplicates
                }
            )

    repair = merge_all(before)
    expected_points = [tuple(p.values()) for p in points if p["globalid"] not in id_map]
    assert values(repair.points) == Counter(expected_points)
    assert values(repair.occupations, "globalid", "parentglobalid") == Counter(
        (o["globalid"], id_map.get(o["parentglobalid"], o["parentglobalid"]))
        for o in occupations
    )


def test_bulk_repair_matches_per_group_repairs_and_keeps_closed_versions(doubled):
    bulk_repair = merge_all(doubled)
    sequential = doubled
    for name in ("MR43", "P2"):
        sequential = merge_exact(sequential, "1332", name, commit=True).register
    assert values(sequential.points) == values(bulk_repair.points)
    assert values(sequential.occupations) == values(bulk_repair.occupations)
    assert ("B", day(5)) in values(sequential.point_history, "globalid", "gdb_to_date")
    assert ("B", day(5)) in values(
        sequential.occupation_history, "parentglobalid", "gdb_to_date"
    )


def test_dry_run_writes_reports_without_publishing(spark, doubled):
    repair = merge_by_pattern_rules(doubled, doubled.table("pattern_rules"))
    assert doubled.reopen().snapshot.number == 0
    assert values(spark.read.parquet(f"{repair.folder}/report"), "status") == Counter(
        ok=1
    )
    invalid_df = spark.read.parquet(f"{repair.folder}/invalid_patterns")
    assert values(invalid_df, "problem") == Counter(
        ["dangling_backslash", "null_pattern"]
    )


def test_change_set_matches_actual_diff(register):
    before = register(**make_messy_tables(seed=3))
    repair = merge_by_alias_rules(before, before.table("alias_rules"), commit=True)
    differences = Counter()
    for table, view in [("bases", "points"), ("occupations", "occupations")]:
        after = {row.row_id: row for row in getattr(repair.register, view).collect()}
        for old in getattr(before, view).collect():
            new = after.get(old.row_id)
            cells = zip(old.asDict(), old, new) if new else []
            changed = (
                [cell for cell in cells if cell[1] != cell[2]] if new else [(None,) * 3]
            )
            differences.update((table, old.row_id, *cell) for cell in changed)
    changes_df = list_changes(repair.plan, before.occupations)
    columns = ["table_name", "row_id", "column_name", "old_value", "new_value"]
    assert differences and values(changes_df, *columns) == differences


def test_on_error_raise_aborts_entire_run(faulty):
    with pytest.raises(
        RepairError, match="1 groups failed.*childless_loser: 1 of the points"
    ):
        merge_all(faulty, commit=True, on_error=OnError.RAISE)
    assert faulty.reopen().snapshot.number == 0


def test_on_error_cancel_project_skips_only_failed_project(faulty):
    repair = merge_all(faulty, on_error=OnError.CANCEL_PROJECT)
    assert values(repair.report, "project_key", "status") == Counter(
        [("X", "cancelled"), ("X", "childless_loser"), ("Y", "ok")]
    )
    assert values(repair.points, "globalid") == Counter("ABCDE")


def test_points_are_not_deleted_when_integrity_checks_fail(doubled):
    changes = changes_from_plan(plan_all(doubled).settled())
    draft = doubled.draft()
    incomplete_changes = replace(
        changes, moves=changes.moves.where("parentglobalid <> 'B'")
    )
    with pytest.raises(RepairError, match="expected occupations"):
        commit_changes(doubled, draft, incomplete_changes)
    assert "bases_history" not in draft
    assert doubled.reopen().snapshot.number == 0

    with pytest.raises(RepairError, match="there were 4 occupations, but 6"):
        apply_changes(
            doubled, replace(changes, moves=changes.moves.union(changes.moves))
        )
    with pytest.raises(RepairError, match="2 points were to be deleted, but 1"):
        apply_changes(
            doubled, replace(changes, edits=changes.edits.where("globalid = 'B'"))
        )


def test_verification_detects_missing_occupation(doubled):
    repair = merge_all(doubled, commit=True)
    draft = repair.register.draft()
    draft.write("occupations_history", repair.occupations.where("globalid <> 'O2'"))
    with pytest.raises(RepairError, match="counts of 1 repaired groups"):
        verify_published_repair(replace(repair, register=doubled.at(draft.publish())))


def test_undo_restores_deleted_moved_and_renamed_rows_without_source(doubled):
    repaired = merge_by_alias_rules(
        doubled, doubled.table("alias_rules"), commit=True
    ).register
    assert ("A", "New", None) in values(
        repaired.points, "globalid", "projeto", "nome_ponto"
    )
    restored = undo_last_repair(
        replace(repaired, source=replace(repaired.source, root="gone"))
    )
    assert collect_histories(restored) == collect_histories(doubled)
    assert (
        undo_last_repair(restored.reopen()).snapshot.number == restored.snapshot.number
    )


def test_resumed_run_matches_uninterrupted_run(register):
    ids = [f"{letter}{n}" for n in range(8) for letter in "AB"]
    tables = register(
        [point(globalid, name=globalid) for globalid in ids],
        make_occupations(*ids),
        # Each rule renames its survivor to match the next rule; this must not affect the result.
        alias_rules=[rule("1332", f"A{n},B{n}", "1332", f"A{n + 1}") for n in range(8)],
    )
    rules = tables.table("alias_rules")
    expected = merge_by_alias_rules(tables, rules)

    interrupted = merge_in_batches(tables, rules, batches=2, max_commits=1)
    assert 0 < finished_rules(interrupted).count() < 8
    resumed = merge_in_batches(tables.reopen(), rules, batches=2)
    assert collect_histories(resumed) == (
        values(expected.points),
        values(expected.occupations),
    )
    assert values(finished_rules(resumed), "times_applied") == {1: 8}
    assert (
        merge_in_batches(resumed, rules, batches=2).snapshot.number
        == resumed.snapshot.number
    )


def test_last_repair_can_be_undone_after_saving_noop_job(doubled):
    repaired = merge_all(doubled, commit=True).register
    after_noop = merge_in_batches(
        repaired, doubled.table("alias_rules").limit(0), 2, max_commits=0
    )
    assert collect_histories(undo_last_repair(after_noop)) == collect_histories(doubled)


def test_batches_can_be_committed_as_versions(doubled):
    rules = doubled.table("alias_rules")
    repaired = merge_in_batches(doubled, rules, batches=2, at=day(9))
    columns = ["globalid", "projeto", "nome_ponto"]
    dry_run = merge_by_alias_rules(doubled, rules)
    assert values(repaired.points, *columns) == values(dry_run.points, *columns)
    assert values(repaired.occupation_history, "parentglobalid") == Counter("AABBCD")


def test_resume_fails_if_tables_changed(doubled):
    rules = doubled.table("alias_rules")
    interrupted = merge_in_batches(doubled, rules, batches=2, max_commits=0)
    new_rows_df = doubled.occupations.withColumn("row_id", F.col("row_id") + 10)
    changed = interrupted.add_rows({"occupations_history": new_rows_df})
    with pytest.raises(RepairError, match="has changed"):
        merge_in_batches(changed, rules, batches=2)


def test_versioned_commit_preserves_history_and_is_idempotent(doubled):
    plan = plan_pattern_rules(doubled, doubled.table("pattern_rules"))
    commit_ts = datetime(2026, 2, 1)
    repaired = execute(doubled, plan, commit=True, at=commit_ts).register
    new_id = FIRST_ADDED_ROW_ID
    columns = ["row_id", "globalid", "projeto", "gdb_from_date", "gdb_to_date"]
    assert values(repaired.point_history, *columns) - values(
        doubled.point_history, *columns
    ) == Counter(
        [
            (1, "A", "1332", day(1), commit_ts),
            (2, "B", "1332", day(1), commit_ts),
            (new_id, "A", "New", commit_ts, OPEN_END_DATE),
        ]
    )
    for history in (repaired.point_history, repaired.occupation_history):
        assert values(history, "row_id") == Counter([*range(1, 6), new_id])
    execute(repaired.reopen(), plan, commit=True, at=commit_ts)
    assert repaired.reopen().snapshot.number == repaired.snapshot.number
    with pytest.raises(RepairError, match="already written"):
        execute(repaired, plan, commit=True, at=day(1))


@pytest.fixture
def catalogue(register):
    parts = [
        {"p_brand": "b", "p_name": name, "p_type": name}
        for name in ("bolt", "BOLT ", "nut")
    ]
    line_items = [{"l_partkey": part_key} for part_key in (2, 2, 3, 9, None)]
    return replace(register(part=parts, lineitem=line_items), roles=PART_ROLES)


def test_repair_supports_other_tables_via_role_mapping(catalogue):
    repair = merge_all(catalogue, commit=True)
    assert values(repair.points) == values(
        catalogue.points.where(F.col("p_partkey") != 2)
    )
    assert values(repair.occupations) == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 9), (5, None)]
    )


@pytest.mark.parametrize(
    "roles, message",
    [
        ({"name": "p_colour"}, "p_colour is missing"),
        ({"project": "p_partkey"}, "p_partkey is bigint, not string"),
        ({"id": "p_type"}, "l_partkey is bigint, not string"),
        ({"created": "p_name"}, "p_name is string, not timestamp_ntz"),
        ({"valid_to": "until"}, "until is missing"),
    ],
)
def test_rejects_roles_that_do_not_match_schema(catalogue, roles, message):
    with pytest.raises(SchemaError, match=message):
        merge_all(replace(catalogue, roles=replace(PART_ROLES, **roles)))
