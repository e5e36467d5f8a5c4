"""Tests for exporting net changes to an external replica."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from onemark import OnemarkError, merge_aliases, merge_all, undo_last_repair
from onemark.history import export
from onemark.history.export import PHASES, validate_changes, export_changes, net_changes
from onemark.sources.snapshots import Snapshot
from tests.tables import OPEN_END_DATE, day, point, make_occupations, values


def make_point_version(objectid, name, start, end=None):
    validity = {"gdb_from_date": day(start), "gdb_to_date": day(end) or OPEN_END_DATE}
    return point("A", 1, name, objectid=objectid, **validity)


@pytest.fixture
def edited(register):
    """Return a register with unchanged, reverted, renamed, deleted and inserted records."""
    return register(
        [
            *[make_point_version(1, "same", 1)],
            *[
                make_point_version(2, None, 1, 6),
                make_point_version(2, "between", 6, 7),
                make_point_version(2, None, 7),
            ],
            *[
                make_point_version(3, "older", 1, 5),
                make_point_version(3, "name", 5, 8),
                make_point_version(3, "Name", 8),
            ],
            *[make_point_version(4, "deleted", 1, 6)],
            *[
                make_point_version(5, "twice", 7),
                make_point_version(5, "undated", None),
            ],
            *[make_point_version(6, "came and went", 6, 7)],
        ]
    )


def test_net_changes_ignore_intermediate_versions(edited):
    changes = net_changes(edited.point_history, day(5))
    assert values(
        changes, "change", "old_row_id", "new_row_id", "nome_ponto"
    ) == Counter(
        [
            ("update", 6, 7, "Name"),
            ("delete", 8, None, "deleted"),
            ("insert", None, 9, "twice"),
        ]
    )
    with_note = edited.point_history.withColumn("note", F.col("row_id") > 3)
    assert values(net_changes(with_note, day(5)), "objectid") == Counter([2, 3, 4, 5])


def test_applying_phases_in_order_replicates_repair_without_orphans(register, tmp_path):
    before = register([point("A"), point("B", 2, "MR 43")], make_occupations(*"ABB"))
    request = "1332", "MR43, MR 43", "1332", "new"
    after = merge_aliases(before, *request, commit=True, at=day(9)).register
    exported = export_changes(after, day(5), str(tmp_path / "export"))

    def build_replica(tables):
        return {
            "bases": dict(tables.points.select("objectid", "globalid").collect()),
            "occupations": dict(
                tables.occupations.select("objectid", "parentglobalid").collect()
            ),
        }

    replica, applied = build_replica(before), []
    for phase in PHASES:
        for row in exported.read(f"phase_{phase}").collect():
            applied.append((row.table_name, row.change))
            replica[row.table_name].pop(row.objectid, None)
            if row.change != "delete":
                replica[row.table_name][row.objectid] = getattr(
                    row, "parentglobalid", row.globalid
                )
            assert set(replica["occupations"].values()) <= set(
                replica["bases"].values()
            )
    assert applied == [
        ("bases", "update"),
        *[("occupations", "update")] * 2,
        ("bases", "delete"),
    ]
    assert (
        replica == build_replica(after)
        and after.reopen().snapshot.number == after.snapshot.number
    )
    assert exported.state["of"] == {
        "root": after.snapshot.root,
        "number": after.snapshot.number,
    }


def test_validation_rejects_missing_duplicated_mislabelled_and_altered_changes(edited):
    changes = net_changes(edited.point_history, day(5))
    invalid_cases = [
        changes.where("change <> 'delete'"),
        changes.union(changes.where("change = 'insert'")),
        changes.replace("insert", "update", "change"),
        changes.replace("Name", "name", "nome_ponto"),
    ]
    for invalid_changes in invalid_cases:
        with pytest.raises(OnemarkError, match="1 records wrong"):
            validate_changes(edited.point_history, day(5), invalid_changes)


def test_export_is_not_published_when_validation_fails(
    spark, edited, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        export, "net_changes", lambda *args: net_changes(*args).limit(1)
    )
    with pytest.raises(OnemarkError, match="2 records wrong"):
        export_changes(edited, day(5), str(tmp_path / "export"))
    assert Snapshot.open(spark, str(tmp_path / "export")).number == 0


def test_export_fails_until_in_place_repair_is_undone(register, tmp_path):
    repaired = merge_all(
        register([point("A"), point("B", 2)], make_occupations(*"AB")), commit=True
    ).register
    with pytest.raises(OnemarkError, match="changed in place"):
        export_changes(repaired, day(5), str(tmp_path / "export"))
    exported = export_changes(
        undo_last_repair(repaired), day(5), str(tmp_path / "export")
    )
    assert export.read_exported_changes(exported).isEmpty()
