"""Test reports against hand-computed results on small synthetic registers: nulls, ties, boundaries.

Rows are numbered from 1 in the order given, and that number is also their `objectid` by default.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import timedelta

import pytest

from onemark.cli.reports import QUERIES
from tests.tables import (
    OPEN_END_DATE,
    day,
    make_edit,
    point,
    rule,
    make_occupations,
    write_tables,
)
from tests.test_statements import to_hashable_rows

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
DUE = day(2) + HOUR


@dataclass(frozen=True)
class Example:
    tables: dict
    columns: str
    rows: list
    arguments: dict = field(default_factory=dict)


def tables(points=(), occupations=(), **extra_tables):
    return {"bases_history": points, "occupations_history": occupations, **extra_tables}


def make_version(objectid, start, end=OPEN_END_DATE, **columns):
    end = end if end is OPEN_END_DATE else day(end)
    return {
        "objectid": objectid,
        "gdb_from_date": day(start),
        "gdb_to_date": end,
        **columns,
    }


def make_occupation_version(objectid, parent_id, start, end=OPEN_END_DATE):
    return make_version(objectid, start, end, parentglobalid=parent_id)


def make_photo(globalid, parent_id, **columns):
    return {"globalid": globalid, "parentglobalid": parent_id, **columns}


def make_image(photo_id, content):
    return {"rel_globalid": photo_id, "image": content}


# Rule 1 applies and A survives. A has a duplicate row, and B has a second row under another name.
ALIAS_TABLES = tables(
    [
        *[
            point("A"),
            point("A"),
            point("B", None, "mr-43"),
            point("B", 1, "elsewhere"),
        ],
        *[point("C", 2), point("C", 3), point("D", 1, "P2"), point(None, 2, "P2")],
        *[point("E", 1, "P3"), point("X", gdb_to_date=day(9))],
    ],
    make_occupations("B", "B", "C", None),
    alias_rules=[
        rule("1332", "MR43 , MR-43,mr43", "1332", None),
        rule("1332", "P2"),
        rule("1332", "P3", "1332", "P3"),
        rule(None, "P3"),
    ],
)
# One duplicate group for each validation check that can fail, and one that passes.
FAULTY_TABLES = tables(
    [
        *[point(None, 1, "no id"), point("A", 2, "no id")],
        *[point("B", 1, "bare"), point("C", 2, "bare")],
        *[point("D", 1, "twice"), point("E", 2, "twice"), point("E", 3, "twice")],
        *[point("F", 1, "copy"), point("F", 1, "copy", objectid=8)],
        *[point("G", 1, "rival"), point("E", 2, "rival")],
        *[point("H", None, " fine"), point("I", 5, "Fine"), point("J", 5, "FINE")],
    ],
    make_occupations(*"AEEHJ"),
)
LINKED_TABLES = tables(
    [point("A", 2, "later"), point("A", 1, "first"), point("B"), point(None)],
    [
        {"globalid": "O", "parentglobalid": "A", "created_date": day(3)},
        {"globalid": "O", "parentglobalid": "A"},
        {"globalid": "P", "parentglobalid": "a"},
        {"globalid": None, "parentglobalid": None},
    ],
    photos_pano=[make_photo("F", "O", objectid=1)] * 2
    + [make_photo("G", "P", objectid=2)],
    photos_bolha=[make_photo("H", None, objectid=7)] * 2,
    attachments=[
        *[
            make_image("F", b"abc"),
            make_image("F", None),
            make_image("G", b"abc"),
            make_image(None, b"abc"),
        ],
        *[make_image("H", b""), make_image("H", b"")],
    ],
)
# Occupations were reparented from A to B and then to C, a current point. X and Y form a cycle.
REPARENTED_TABLES = tables(
    [point("C"), point("K"), point("A", gdb_to_date=day(2))],
    [
        *[
            make_occupation_version(1, "A", 1, 2),
            make_occupation_version(1, "B", 2, 5),
            make_occupation_version(1, "C", 5),
        ],
        *[
            make_occupation_version(2, "A", 1, 4),
            make_occupation_version(2, "Z", None, 4),
            make_occupation_version(2, "B", 4),
        ],
        *[
            make_occupation_version(3, "K", 1, 2),
            make_occupation_version(3, "C", 2, 3),
            make_occupation_version(3, None, 3),
        ],
        *[
            make_occupation_version(4, "X", 1, 2),
            make_occupation_version(4, "Y", 2, 3),
            make_occupation_version(4, "X", 3),
            make_occupation_version(5, "A", 9),
        ],
    ],
)
REPEATED_VERSION_TABLES = tables(
    [
        *[point("A", **make_version(1, 1, 2)), point("A", **make_version(1, 2))],
        *[point("B", 1, "P2", **make_version(2, 1))] * 2,
        *[point("C", None, "p3", objectid=3), point("C", 9, "P3 ", objectid=4)],
        *[point("D", 1, "P3", objectid=5), point(None, 1, None, objectid=6)],
        *[
            point("E", 1, "", **make_version(7, 1, 2)),
            point("E", 1, " ", **make_version(7, None, None)),
        ],
        point("A", 1, None, **make_version(8, 1, None)),
    ],
    make_occupations("E", "E", "e"),
)
MALFORMED_RULE_TABLES = tables(
    [point("A"), point(None, 1, " mr43"), point("B", 1, " "), point("C", 1, None)],
    alias_rules=[
        rule("1332", "MR43"),
        rule("1332", "mr43 ,\tMR43,"),
        rule(None, "MR43", None),
        rule("1332, X", "P 2"),
    ],
)

EXAMPLES = {
    "preview_aliases": Example(
        ALIAS_TABLES,
        "rule_id base_row_id ocupacao_row_id acao",
        [
            (1, 1, None, "MANTER ESTA BASE"),
            (1, 2, None, "REMOVER REGISTRO FISICO REPETIDO"),
            (1, 3, 1, "CONVERTER EM OCUPACAO DA BASE MANTIDA"),
            (1, 3, 2, "CONVERTER EM OCUPACAO DA BASE MANTIDA"),
            (1, 5, 3, "CONVERTER EM OCUPACAO DA BASE MANTIDA"),
            (1, 6, 3, "CONVERTER EM OCUPACAO DA BASE MANTIDA"),
            (2, 7, None, "MANTER ESTA BASE"),
            (2, 8, None, "ERRO: BASE SEM OCUPACAO"),
            (3, 9, None, "MANTER ESTA BASE"),
        ],
    ),
    "change_set": Example(
        ALIAS_TABLES,
        "table_name row_id change column_name old_value new_value",
        [
            ("bases", 1, "rename", "nome_ponto", "MR43", None),
            *[("bases", row, "delete", None, None, None) for row in range(2, 7)],
            ("occupations", 1, "reparent", "parentglobalid", "B", "A"),
            ("occupations", 2, "reparent", "parentglobalid", "B", "A"),
            ("occupations", 3, "reparent", "parentglobalid", "C", "A"),
        ],
    ),
    "alias_merge_report": Example(
        ALIAS_TABLES,
        "rule_id canonical_point losers children_moved",
        [
            (1, None, "ObjectID: 5\nGlobalID: C\n\nObjectID: 3\nGlobalID: B", 3),
            (3, "P3", "Nenhuma outra base precisou ser convertida.", 0),
        ],
    ),
    "merge_blockers": Example(
        FAULTY_TABLES,
        "row_id problem",
        [
            *[(1, "null_survivor_id"), (4, "childless_loser"), (9, "deleted_mismatch")],
            *[(6, "moved_mismatch"), (7, "moved_mismatch")],
            *[(6, "overlap"), (7, "overlap"), (11, "overlap")],
        ],
    ),
    "compare_policies": Example(
        FAULTY_TABLES,
        "nome_ponto policy status rows_deleted children_moved",
        [
            ("NO ID", "exact", "null_survivor_id", 0, 0),
            ("NO ID", "aliases", "null_id", 0, 0),
            ("NO ID", "patterns", "null_survivor_id", 0, 0),
            *[
                ("BARE", policy, "childless_loser", 0, 0)
                for policy in ("exact", "aliases")
            ],
            ("BARE", "patterns", "ok", 1, 0),
            ("TWICE", "exact", "moved_mismatch", 0, 0),
            *[("TWICE", "aliases", "ok", 3, 2), ("TWICE", "patterns", "ok", 2, 2)],
            ("COPY", "exact", "deleted_mismatch", 0, 0),
            *[("COPY", "aliases", "ok", 1, 0), ("COPY", "patterns", "ok", 0, 0)],
            *[("RIVAL", policy, "ok", 1, 2) for policy in ("exact", "patterns")],
            ("RIVAL", "aliases", "ok", 3, 2),
            *[
                ("FINE", policy, "ok", 2, 2)
                for policy in ("exact", "aliases", "patterns")
            ],
        ],
    ),
    "merge_report_entries": Example(
        FAULTY_TABLES,
        "position entry",
        [
            (1, "Nome: FINE | Projeto: 1332 | ObjectID: 14 | GlobalID: J"),
            (2, "Nome:  fine | Projeto: 1332 | ObjectID: 12 | GlobalID: H"),
        ],
    ),
    "repair_failures": Example(
        tables(
            [
                *FAULTY_TABLES["bases_history"][:9],
                point("C", 3, "bare"),
                point(None, 4, "BARE2"),
            ],
            FAULTY_TABLES["occupations_history"],
            alias_rules=[
                rule("1332", names) for names in ("bare", "no id,bare2", "nothing")
            ],
            pattern_rules=[rule(["%"], names) for names in (["copy", "twice"], ["c%"])],
        ),
        "policy rule_id nome_ponto status members offenders expected actual",
        [
            ("exact", None, "NO ID", "null_survivor_id", 2, 1, None, None),
            ("exact", None, "BARE", "childless_loser", 3, 2, None, None),
            ("exact", None, "TWICE", "moved_mismatch", 3, None, 4, 2),
            ("exact", None, "COPY", "deleted_mismatch", 2, None, 1, 0),
            ("aliases", 1, None, "childless_loser", 3, 1, None, None),
            ("aliases", 2, None, "null_id", 3, 2, None, None),
            ("aliases", 3, None, "no_match", 0, 0, None, None),
            ("patterns", 1, None, "overlap", 5, 2, None, None),
            ("patterns", 2, None, "overlap", 2, 2, None, None),
        ],
    ),
    "rank_point": Example(
        tables(
            [point("A", None), point("B", 2, " mr43"), point(None, 2, objectid=0)]
            + [point("C", 1, "")]
        ),
        "row_id quantidade ordem globalid_base_mantida",
        [(3, 3, 1, None), (2, 3, 2, None), (1, 3, 3, None)],
        {"project": "1332", "point": "MR43"},
    ),
    "key_disagreements": Example(
        tables(
            [
                point(None, 1, "", project)
                for project in ("b", " b", "B", "c", "c", None, None)
            ]
        ),
        "projeto nome_ponto project_forms members unreported",
        [("B", "", ("B", "b"), 3, 1)],
    ),
    "attachment_lineage": Example(
        LINKED_TABLES,
        "base_globalid ocupacao_globalid kind attachment_id image_bytes nome_ponto",
        [("A", "O", "pano", 1, 3, "first"), ("A", "O", "pano", 2, None, "first")],
    ),
    "link_audit": Example(
        LINKED_TABLES,
        "table_name row_ref parent_id problem copies",
        [
            *[("bases", row, None, "childless", 1) for row in (3, 4)],
            *[
                ("occupations", 3, "a", "orphan", 1),
                ("occupations", 4, None, "orphan", 1),
            ],
            *[
                ("photos_bolha", 7, None, "orphan", 2),
                ("attachments", 4, None, "orphan", 1),
            ],
        ],
    ),
    "point_inventory": Example(
        LINKED_TABLES,
        "globalid occupations last_occupied fotos_pano fotos_bolha attachments image_bytes",
        [("A", 2, day(3), 2, 0, 2, 3)] * 2
        + [(i, 0, None, 0, 0, 0, 0) for i in ("B", None)],
    ),
    "repeated_images": Example(
        LINKED_TABLES,
        "first_attachment_id copies photos image_bytes surplus_bytes",
        [(1, 3, 2, 3, 6)],
    ),
    "project_quality": Example(
        tables(
            [
                point("A", 1, "", "x"),
                point(None, None, " ", "X "),
                *[point("B", 1, None, "x")] * 2,
            ]
            + [*[point("A", 1, "P", None)] * 2, point("C", 1, "P", " ")],
            make_occupations("A", None),
        ),
        "projeto points unnamed without_id undated childless duplicate_groups duplicate_rate",
        [
            ("X", 4, 4, 1, 1, 3, 1, 0.25),
            (None, 2, 0, 0, 0, 0, 0, 0),
            ("", 1, 0, 0, 0, 1, 0, 0),
        ],
    ),
    "duplicates_by_user": Example(
        tables(
            [
                point("A", created_day, created_user=user)
                for created_day, user in zip([None, 2, 2], "uuU")
            ]
            + [*[point("B", 1, "P2")] * 2, *[point("C", 1, None, created_user="u")] * 2]
        ),
        "created_user points duplicates own_duplicates duplicate_rate",
        [("u", 4, 1, 1, 0.25), ("U", 1, 1, 0, 1), (None, 2, 1, 0, 0.5)],
    ),
    "attribute_conflicts": Example(
        tables(
            [
                point("A", 1, local_ponto=" ", tipo_ponto="pin", cadastrador="crew"),
                point("B", None, local_ponto="gate", tipo_ponto="PIN ", cadastrador=""),
                point("C", 2, local_ponto="Wall", tipo_ponto="plate"),
                point("D", 2, local_ponto="wall", cadastrador="CREW"),
            ]
        ),
        "column_name kind survivor_value first_lost_value lost_values",
        [
            ("local_ponto", "fillable", " ", "Wall", 2),
            ("tipo_ponto", "conflict", "pin", "plate", 1),
        ],
    ),
    "record_versions": Example(
        REPEATED_VERSION_TABLES, "row_id is_current", [(1, False), (2, True)]
    ),
    "classify_repeats": Example(
        REPEATED_VERSION_TABLES,
        "nome_ponto stored_rows current_ids kind",
        [("MR43", 2, 1, "history"), ("P2", 2, 1, "history")]
        + [("P3", 3, 2, "duplicate"), ("", 2, 0, "history")],
    ),
    "repeated_globalids": Example(
        REPEATED_VERSION_TABLES,
        "globalid stored_rows records current_rows kind first_row_id purge_loses_current",
        [
            ("A", 3, 2, 1, "history", 1, True),
            ("B", 2, 1, 2, "copies", 3, False),
            ("C", 2, 2, 2, "shared_id", 6, False),
            ("E", 2, 1, 0, "deleted", 9, False),
        ],
    ),
    "deleted_points": Example(
        REPEATED_VERSION_TABLES,
        "objectid nome_ponto deleted_at occupations_left id_still_current",
        [(7, "", day(2), 2, False), (8, None, None, 0, True)],
    ),
    "points_as_of": Example(
        tables(
            [
                make_version(1, 1, 5, globalid="gone"),
                make_version(2, 5, 6, globalid="A"),
                make_version(3, 6),
            ]
            + [
                make_version(4, None),
                make_version(5, 1, None),
                make_version(6, 2),
                make_version(6, 2),
                make_version(6, 1),
            ],
            [
                make_occupation_version(1, "A", 1),
                make_occupation_version(1, "B", 2),
                *[make_occupation_version(2, "A", 1)] * 2,
                make_occupation_version(3, None, 1),
            ],
        ),
        "objectid row_id occupations",
        [(2, 2, 1), (6, 7, 0)],
        {"moment": day(5)},
    ),
    "version_changes": Example(
        tables(
            [
                make_version(1, 2, projeto="a", nome_ponto=""),
                make_version(1, 1, projeto="A"),
            ]
            + [
                make_version(1, None, projeto="x"),
                make_version(1, 2, projeto="a"),
                make_version(2, 3),
            ]
        ),
        "row_id column_name old_value new_value",
        [
            (1, "projeto", "A", "a"),
            (1, "nome_ponto", None, ""),
            (4, "nome_ponto", "", None),
        ],
    ),
    "history_integrity": Example(
        tables(
            [
                make_version(1, *interval)
                for interval in [(1, 2), (2, 3), (3, 1), (None, 4), (4, 6), (5, 5)]
            ],
            [make_version(1, 1), make_version(1, None)],
        ),
        "table_name row_id problem",
        [
            *[("bases", 3, "reversed"), ("bases", 4, "missing_date")],
            *[
                ("bases", 5, "gap"),
                ("bases", 6, "overlap"),
                ("occupations", 2, "missing_date"),
            ],
            *[("occupations", row, "several_current") for row in (1, 2)],
        ],
    ),
    "past_merges": Example(
        REPARENTED_TABLES,
        "from_globalid to_globalid kind occupations first_moved_at last_moved_at",
        [
            ("A", "B", "merge", 2, day(2), day(4)),
            ("B", "C", "merge", 1, day(5), day(5)),
            ("K", "C", "correction", 1, day(2), day(2)),
            ("X", "Y", "merge", 1, day(2), day(2)),
            ("Y", "X", "merge", 1, day(3), day(3)),
        ],
    ),
    "reattach_orphans": Example(
        REPARENTED_TABLES,
        "parentglobalid new_parentglobalid status",
        [(parent_id, "C", "reattached") for parent_id in "AB"]
        + [(parent_id, None, "unresolved") for parent_id in ("X", None)],
    ),
    "validate_alias_rules": Example(
        MALFORMED_RULE_TABLES,
        "rule_id problem",
        [
            *[(2, "blank_alias"), (2, "repeated_alias")],
            *[(3, "missing_list"), (3, "missing_canonical")],
            *[(4, "canonical_unlisted"), (4, "rename_collision")],
        ],
    ),
    "expand_alias_rules": Example(
        MALFORMED_RULE_TABLES,
        "rule_id projeto nome_ponto matches",
        [(1, "1332", "MR43", 2), (2, "1332", "MR43", 2), (2, "1332", "", 1)]
        + [(4, "1332", "P 2", 0), (4, "X", "P 2", 0)],
    ),
    "rule_components": Example(
        tables(
            [
                point(None, 3, "a"),
                point("B", None, "b"),
                point("B", 2, "c"),
                point(None, 1, "d"),
            ],
            alias_rules=[rule("1332", names) for names in ("a", "a,b", "d", "none")]
            + [rule("1332", "c", "1332", None)],
        ),
        "rule_id component_id rules points survivor_row_id canonical_conflict",
        [(n, 1, 3, 3, 3, True) for n in (1, 2, 5)]
        + [(3, 3, 1, 1, 4, False), (4, 4, 1, 0, None, False)],
    ),
    "screen_new_points": Example(
        tables(
            [point("A", None), point("B", 2)],
            point_edits=[
                *[make_edit(1, "insert", 1, 11, " mr43")] * 2,
                *[
                    make_edit(2, "insert", 5, 12, ""),
                    make_edit(4, "insert", 4, 14, " "),
                ],
                *[
                    make_edit(3, "insert", 4, 13, ""),
                    make_edit(5, "insert", 1, 15, None),
                ],
                *[
                    make_edit(6, "INSERT", 1, 16, ""),
                    make_edit(7, "insert", None, 17, ""),
                ],
            ],
        ),
        "edit_id verdict target_objectid",
        [(1, "existing", 2), (2, "repeat", 13), (3, "new", 13), (4, "repeat", 13)]
        + [(5, "no_key", 15)],
    ),
    "near_name_pairs": Example(
        tables(
            [
                point("A", 1, name)
                for name in ("VT 12", "vt 12", "VY 12", "VT12", "VT 13", "TV 12")
            ]
            + [point("B", 1, "VX 12", "other"), point("C", 1, ""), point("D", 1, "Q")]
        ),
        "left_name right_name left_points right_points",
        [("VT 12", "VY 12", 2, 1), ("VT 12", "VT12", 2, 1)],
    ),
    "project_variants": Example(
        tables(
            [
                point("A", 1, "p", project)
                for project in ("48", "48 b", "481", "4_", " ")
            ]
            + [point("B", 1, " ", project) for project in ("48", "48 B 2")]
        ),
        "base_projeto variant_projeto base_points variant_points shared_names",
        [
            ("48", "48 B", 2, 1, 1),
            ("48", "48 B 2", 2, 1, 0),
            ("48 B", "48 B 2", 1, 1, 0),
        ],
    ),
    "suggest_missing_project": Example(
        tables(
            [
                point("A", created_day, "P", project, created_user="u")
                for created_day, project in [
                    (3, "late"),
                    (1, "early"),
                    (1, "too"),
                    (2, " "),
                    (None, None),
                ]
            ]
            + [point("B", 1, "P", None), point("C", 1, "P", "nobody's")]
        ),
        "row_id suggested_projeto source_row_id gap_seconds",
        [(4, "EARLY", 2, 86_400), (5, None, None, None), (6, None, None, None)],
    ),
    "stream_edit_activity": Example(
        tables(
            point_edits=[
                *[make_edit(1, "insert", 1) | {"received_at": day(1) + HOUR}] * 2,
                make_edit(2, "update", 1)
                | {"received_at": day(1) + HOUR + TICK, "projeto": " 1332"},
                make_edit(3, "delete", 1) | {"projeto": None},
                make_edit(4, "delete", 2) | {"projeto": " ", "received_at": day(30)},
                make_edit(5, "Insert", 2),
            ]
        ),
        "edit_day projeto inserts updates deletes late",
        [
            (day(1).date(), "1332", 1, 1, 0, 1),
            (day(1).date(), None, 0, 0, 1, 0),
            (day(2).date(), "", 0, 0, 1, 1),
        ],
    ),
    "stream_link_confirmation": Example(
        tables(
            [make_version(1, 2, 3, globalid=i) for i in [*"ABCD", None]]
            + [make_version(1, 9, globalid="B")],
            [
                {"parentglobalid": parent_id, "gdb_from_date": start}
                for parent_id, start in zip("ABCD", [DUE, DUE + TICK, day(1), None])
            ],
        ),
        "globalid status",
        [("A", "confirmed"), ("B", "late"), ("C", "confirmed"), ("D", "missing")],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Return a future for each example's rows. The jobs are small, so they run concurrently."""

    def run_report(name, data_dir):
        example = EXAMPLES[name]
        report = QUERIES[name](
            spark, write_tables(data_dir, **example.tables), **example.arguments
        )
        return to_hashable_rows(report.select(example.columns.split()).collect())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(reports, name):
    assert Counter(reports[name].result()) == Counter(EXAMPLES[name].rows)
