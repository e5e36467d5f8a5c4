"""Tests that sequential jobs on one register see and preserve the changes of earlier jobs."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from onemark import (
    Register,
    RepairError,
    merge_all,
    merge_by_alias_rules,
    merge_by_pattern_rules,
    merge_exact,
    merge_patterns,
    undo_last_repair,
)
from onemark.audit.duplicates import duplicate_groups
from onemark.history.edits import QUARANTINE
from onemark.history.ingest import REJECTED_LINES, get_latest_points, ingest
from onemark.history.merges import past_merges, reattach_orphans
from onemark.history.superseding import FIRST_ADDED_ROW_ID
from onemark.history.upkeep import process_delivery, get_row_lineage
from onemark.repair import queries, reviewed
from onemark.repair.resumable import merge_in_batches
from onemark.schemas import POINT
from onemark.sources.exports import load_exports, read_loaded_lines, parse_lines
from tests.brute_force import key
from tests.ledger import ReferenceRegister, get_latest_edits, is_current
from tests.tables import (
    make_arrow_table,
    day,
    make_edit,
    point,
    read_rows,
    rule,
    make_occupations,
    values,
)

every_dataset = pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])


@pytest.fixture
def edits(register):
    return lambda *rows: register(point_edits=rows).table("point_edits")


def validity(row):
    return (
        row["gdb_from_date"],
        None if is_current(row) else row["gdb_to_date"],
        is_current(row),
    )


def test_edits_merges_and_late_occupations_apply_incrementally(register, edits):
    tables = register([point("A"), point("B", 2)], make_occupations(*"ABC"))
    first = edits(
        make_edit(1, "insert", 5, 3) | point("C", 3),
        make_edit(2, "update", 5, 2) | point("B", 2),
    )
    tables = ingest(tables, edits=first)
    assert values(duplicate_groups(tables.points)) == Counter([("1332", "MR43", 3)])

    tables = merge_all(tables, commit=True).register
    late = register([], [{"row_id": 9, "objectid": 9, "parentglobalid": "B"}])
    tables = tables.add_rows({"occupations_history": late.occupation_history})
    assert values(
        past_merges(tables), "from_globalid", "to_globalid", "occupations"
    ) == Counter([("B", "A", 1), ("C", "A", 1)])
    tables = reattach_orphans(tables, commit=True).register
    assert values(tables.occupations, "parentglobalid") == Counter("AAAA")

    stale_update = make_edit(3, "update", 6, 2) | point("B")
    insert = make_edit(4, "insert", 6, 4) | point("D")
    second = edits(stale_update, insert)
    tables = ingest(tables.reopen(), edits=first.union(second))
    assert values(tables.points, "globalid") == Counter("AD")
    assert values(tables.table(QUARANTINE), "edit_id", "reason") == Counter(
        [(3, "merged_record")]
    )


def test_ingest_handles_out_of_order_and_replayed_batches(register, edits):
    tables = register([point("A"), point("B")])
    newer = [
        make_edit(2, "delete", 5),
        make_edit(3, "update", 5, 2, "new"),
        make_edit(4, "insert", None),
    ]
    older = [make_edit(1, "update", 4), make_edit(0, "update", 5, 2, "old")]
    for batch in (newer, older, newer):
        tables = ingest(tables, edits=edits(*batch))
        assert values(get_latest_points(tables), "objectid", "nome_ponto") == Counter(
            [(2, "new")]
        )
    assert values(tables.table(QUARANTINE), "reason") == Counter(["missing_edited_at"])
    assert values(tables.point_history, "row_id") == Counter([1, 2, FIRST_ADDED_ROW_ID])


def test_loaded_exports_are_ingested_into_register(spark, register, tmp_path):
    tables = register([point("A"), point("B", gdb_to_date=day(2))])
    (tmp_path / "exports").mkdir()
    # Synthetic export lines, one of them intentionally malformed.
    files = {"b.csv": "1,A,X,old,,,,,\n2,B,,,,,,,\nbroken", "a.csv": "1,A,X,new,,,,,"}
    for name, text in files.items():
        (tmp_path / "exports" / name).write_text(text)
        loaded = load_exports(
            spark, str(tmp_path / "exports"), str(tmp_path / "loaded")
        )
        tables = ingest(tables, lines=read_loaded_lines(loaded))
    assert values(tables.points, "nome_ponto") == Counter(["new"])
    assert values(tables.table(REJECTED_LINES), "reason") == Counter(
        ["deleted_record", "malformed"]
    )


def test_delivery_reattaches_ingests_and_repairs_without_losing_history(
    register, edits
):
    tables = register(
        [point("A"), point("B", 2), point("C", 3, "P")], make_occupations("C")
    )
    tables = merge_patterns(
        tables, ["%"], ["mr%"], "1332", "MR43", commit=True, at=day(8)
    ).register
    late = register(
        [], [{"row_id": 9, "objectid": 9, "parentglobalid": "B"}]
    ).occupation_history
    tables = process_delivery(
        tables, day(9), edits(make_edit(7, "update", 5, 3) | point("C", 3)), late
    )
    columns = ["source_row_id", "last_edit_id", "globalid", "parentglobalid"]
    assert values(get_row_lineage(tables), *columns) == Counter(
        [(1, None, "A", None), (1, None, "O1", "A"), (9, None, None, "A")]
    )
    assert values(tables.point_history, "globalid") == Counter("ABCC")


def test_commit_rewrites_only_affected_files(spark, tmp_path):
    for n in range(8):
        ids = [{"row_id": 2 * n + k, "objectid": 2 * n + k} for k in (0, 1)]
        rows = {
            "bases_history": [point(f"P{i['row_id']}", 1, f"N{n}", **i) for i in ids],
            "occupations_history": [
                {"parentglobalid": f"P{i['row_id']}", **i} for i in ids
            ],
        }
        for name in rows:
            folder = tmp_path / "in put" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(name, rows[name]), folder / f"{n}.parquet")
    tables = Register.open(spark, str(tmp_path / "in put"), str(tmp_path / "out"))
    after = merge_exact(tables, "1332", "N3", commit=True).register.reopen()

    for name, expected_row_count in [("bases_history", 1), ("occupations_history", 2)]:
        old_paths, new_paths = set(tables.stored(name).paths), set(
            after.stored(name).paths
        )
        assert [Path(file).name for file in old_paths - new_paths] == ["3.parquet"]
        assert (
            spark.read.parquet(*(new_paths - old_paths)).count() == expected_row_count
        )
    assert values(after.points, "row_id") == Counter(set(range(16)) - {7})
    assert values(after.occupations, "parentglobalid")["P6"] == 2


def test_catalog_tables_are_copied_on_first_commit(spark, register, tmp_path):
    source = register(
        [point("A"), point("B", 2), point("C", 1, "P", "other")],
        make_occupations(*"AB"),
    )
    for name in ("bases_history", "occupations_history"):
        source.table(name).createOrReplaceGlobalTempView(name)
    repair = merge_all(
        Register.open(spark, "catalog:global_temp", f"{tmp_path}/out"), commit=True
    )
    assert values(repair.points, "globalid", "projeto") == Counter(
        [("A", "1332"), ("C", "other")]
    )
    assert values(repair.occupations, "parentglobalid") == Counter("AA")


def test_undo_removes_merge_from_history_and_allows_edits(register, edits):
    tables = register([point("A"), point("B", 2)], make_occupations(*"AB"))
    tables = undo_last_repair(merge_all(tables, commit=True).register)
    assert past_merges(tables).isEmpty()
    tables = ingest(tables, edits=edits(make_edit(1, "update", 5, 2, "edited")))
    assert values(tables.points, "nome_ponto") == Counter(["MR43", "edited"])


@pytest.fixture
def two_requests(register):
    points = [point("A"), point("B", 2), point("C", 1, "P2"), point("D", 2, "p2")]
    aliases = [rule("1332", "MR43"), rule("1332", "P2", "1332", "P2")]
    patterns = [rule(["%"], ["p_"])]
    return register(
        points, make_occupations(*"ABCD"), alias_rules=aliases, pattern_rules=patterns
    )


def test_commit_at_same_timestamp_is_idempotent_and_rejects_different_changes(
    two_requests,
):
    first_rule = two_requests.table("alias_rules").limit(1)
    patterns = two_requests.table("pattern_rules")
    merged = merge_by_alias_rules(
        two_requests, first_rule, commit=True, at=day(9)
    ).register
    merge_by_alias_rules(merged, first_rule, commit=True, at=day(9))
    with pytest.raises(RepairError, match="already written"):
        merge_by_pattern_rules(merged, patterns, commit=True, at=day(9))
    assert merged.reopen().snapshot.number == merged.snapshot.number


def test_reused_job_name_rejects_different_rules_until_job_completes(two_requests):
    first, second = (
        two_requests.table("alias_rules").where(F.col("rule_id") == n) for n in (1, 2)
    )
    paused = merge_in_batches(two_requests, first, batches=1, max_commits=0)
    with pytest.raises(RepairError, match="other rules"):
        merge_in_batches(paused, second, batches=1)
    merged = merge_in_batches(
        merge_in_batches(paused, first, batches=1), second, batches=1
    )
    assert values(merged.points, "globalid") == Counter("AC")


def test_new_version_does_not_change_survivor_priority(register):
    tables = register([point("A", 1, "one"), point("B", 1, "two", objectid=1)])
    for n, pattern in enumerate(["one", "%"], 2):
        repair = merge_patterns(
            tables, ["%"], [pattern], "1332", "new", commit=True, at=day(n)
        )
        tables = repair.register
    assert values(tables.points, "globalid") == Counter("A")


def test_stale_groups_of_a_stored_plan_are_written_for_review(
    spark, two_requests, edits
):
    path = reviewed.store_plan(two_requests)
    edited = ingest(two_requests.reopen(), edits=edits(make_edit(1, "delete", 5, 4)))
    repair = reviewed.commit_plan(edited, path)
    assert values(repair.points, "globalid") == Counter("AC")
    stale = spark.read.parquet(f"{repair.folder}/{reviewed.STALE_GROUPS}")
    assert values(stale) == Counter([("1332", "P2")])


def test_rename_survivors_requires_only_points_and_rules(spark, tmp_path):
    rules = [rule(["%"], ["%"], "X")]
    rows = {"bases_history": [point("A"), point("B", 2)], "pattern_rules": rules}
    for name in rows:
        pq.write_table(make_arrow_table(name, rows[name]), tmp_path / f"{name}.parquet")
    renamed = queries.rename_survivors(spark, str(tmp_path))
    assert values(renamed, "globalid", "projeto", "rule_id") == Counter([("A", "X", 1)])


@every_dataset
@pytest.mark.parametrize("query", ["ingest_into_register"])
def test_ingested_versions_match_reference(spark, rows, datasets, dataset):
    reference = ReferenceRegister(datasets[dataset])
    reference.now = datetime(2026, 2, 1)
    deleted = {p["objectid"] for p in reference.bases} - {
        p["objectid"] for p in reference.points
    }
    lines = parse_lines(Register.open(spark, datasets[dataset]).table("export_lines"))
    valid_lines = sorted(lines.where("status = 'ok'").collect())
    changes = {
        line.objectid: line.asDict()
        for line in valid_lines
        if line.objectid not in deleted
    }
    reference.apply(
        changes | get_latest_edits(read_rows(datasets[dataset], "point_edits"))
    )
    sources = [("edit", "edit_id"), ("export", "line_id"), ("stored", "row_id")]
    assert Counter(map(tuple, rows)) == Counter(
        (
            *next((s, p[c]) for s, c in sources if c in p),
            *map(p.get, POINT),
            *validity(p),
        )
        for p in reference.bases
    )


@every_dataset
@pytest.mark.parametrize("query", ["commit_reviewed_plan"])
def test_committing_reviewed_plan_skips_stale_groups(rows, datasets, dataset):
    def fingerprint(group):
        ids = [(p["objectid"], p["globalid"]) for p in group]
        return ids[:1], Counter(ids)

    reference = ReferenceRegister(datasets[dataset])
    reference.now, planned = datetime(2026, 2, 1), reference.sound_groups()
    reference.apply(get_latest_edits(read_rows(datasets[dataset], "point_edits")))
    valid = reference.sound_groups()
    child_counts = Counter(o["parentglobalid"] for o in reference.occupations)
    unchanged = {
        k: valid[k]
        for k in planned
        if fingerprint(valid.get(k, [])) == fingerprint(planned[k])
    }
    reference.merge(unchanged.values())
    counts_after = Counter(map(key, reference.points))
    expected = Counter()
    for group_key, (survivor, *duplicates) in planned.items():
        moved = sum(child_counts[duplicate["globalid"]] for duplicate in duplicates)
        outcome = (
            ("committed", len(duplicates), moved)
            if group_key in unchanged
            else ("stale", 0, 0)
        )
        ids = survivor["objectid"], survivor["globalid"]
        expected[
            *group_key, *ids, len(duplicates), *outcome, counts_after[group_key]
        ] += 1
    assert Counter(map(tuple, rows)) == expected
