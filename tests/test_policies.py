"""Tests for the three merge policies against manually computed results."""

from collections import Counter

import pytest

from onemark import Register, merge_aliases, merge_exact, merge_patterns
from onemark.plans.plan import plan_repair
from onemark.plans.policy import POLICIES
from onemark.plans.selection import by_alias_rules
from onemark.repair.merge import execute
from tests.tables import point, rule, make_occupations, values, write_tables

# Each case lists points as (id, objectid, day created[, name]), the parent of each occupation, and
# the expected outcomes under the exact, aliases and patterns policies. An outcome is either the
# name of the failed check or "<survivor id> <occupations moved> <rows deleted>".
CASES = {
    "plain": (
        [("A", 10, 2), ("B", 11, 1, " mr43 "), ("C", 12, 3)],
        "AABC",
        ["B 3 2", "B 3 2", "B 3 2"],
    ),
    "tied and missing dates": (
        [("A", 12, 1), ("B", 11, 1), ("C", 10, None)],
        "ABC",
        ["B 2 2", "B 2 2", "B 2 2"],
    ),
    "no match": ([("A", 10, 1, "MR44")], "A", ["too_few_rows", "no_match", "no_match"]),
    "lone row": ([("A", 10, 1, " mr43 ")], "A", ["too_few_rows", "A 0 0", "A 0 0"]),
    "childless loser": (
        [("A", 10, 1), ("B", 11, 2)],
        "A",
        ["childless_loser", "childless_loser", "A 0 1"],
    ),
    "childless survivor": (
        [("A", 10, 1), ("B", 11, 2)],
        "B",
        ["A 1 1", "A 1 1", "A 1 1"],
    ),
    "oldest has no id": (
        [(None, 10, 1), ("B", 11, 2)],
        "B",
        ["null_survivor_id", "null_id", "null_survivor_id"],
    ),
    "newer has no id": (
        [("A", 10, 1), (None, 11, 2)],
        "A",
        ["childless_loser", "null_id", "A 0 0"],
    ),
    "loser stored twice": (
        [("A", 10, 1), ("B", 11, 2), ("B", 11, 2)],
        "AB",
        ["moved_mismatch", "A 1 2", "A 1 2"],
    ),
    "survivor stored twice": (
        [("A", 10, 1), ("A", 10, 1), ("B", 11, 2)],
        "AB",
        ["deleted_mismatch", "A 1 2", "A 1 1"],
    ),
    "copy outside the selection": (
        [("A", 10, 1), ("B", 11, 2), ("B", 11, 2, "OLD")],
        "AB",
        ["A 1 1", "A 1 2", "A 1 1"],
    ),
    "one id under two records": (
        [("A", 10, 1), ("A", 11, 2)],
        "A",
        ["A 1 1", "A 0 1", "A 0 0"],
    ),
}


@pytest.fixture(
    scope="module", params=range(3), ids=[policy.name for policy in POLICIES]
)
def outcomes(request, spark, tmp_path_factory):
    """Commit all cases in a single run per policy, isolating each case in its own project."""
    points, parent_ids = [], []
    for case, (rows, case_parent_ids, _) in CASES.items():
        for globalid, objectid, *rest in rows:
            scoped_id = globalid and globalid + case
            points.append(point(scoped_id, *rest, project=case, objectid=objectid))
        parent_ids += [parent_id + case for parent_id in case_parent_ids]
    folder = write_tables(
        tmp_path_factory.mktemp("cases"),
        bases_history=points,
        occupations_history=make_occupations(*parent_ids),
        alias_rules=[rule(case, "MR43", canonical_project=case) for case in CASES],
    )
    register = Register.open(spark, folder)
    selection = by_alias_rules(register.points, register.table("alias_rules"))
    plan = plan_repair(selection, register.occupations, POLICIES[request.param])
    repair = execute(register, plan, commit=True)
    report = {row.canonical_project: row for row in repair.report.collect()}
    return request.param, report, values(repair.points, "projeto")


@pytest.mark.parametrize("case", CASES)
def test_policy_produces_expected_outcome(outcomes, case):
    policy_index, report, remaining_counts = outcomes
    points, _, expected = CASES[case]
    row = report[case]
    if row.status == "ok":
        actual = f"{row.survivor_globalid[0]} {row.children_moved} {row.rows_deleted}"
    else:
        actual = row.status
        assert (row.children_moved, row.rows_deleted) == (0, 0)
    assert actual == expected[policy_index]
    assert remaining_counts[case] == len(points) - row.rows_deleted


@pytest.fixture
def spellings(register):
    points = [
        point("A", 2, "MR 24", "1333"),
        point("B", 1, "MR24", "1333 2"),
        point("C", 3, "MR-24", "1333"),
        point("D", 4, "MR 240", "1333"),
    ]
    return register(points, make_occupations(*"ABCD"))


def test_merge_exact_reports_preview_notices_and_after_check(register):
    photos = [{"parentglobalid": "O1"}]
    tables = register(
        [point("A", 2), point("B", 1, " mr43 "), point("C", 3, "MR44")],
        make_occupations(*"ABC"),
        photos_pano=photos * 2,
        photos_bolha=photos * 3,
    )
    repair = merge_exact(tables, " 1332", "Mr43")
    assert values(repair.preview(), "ordem", "base_globalid") == Counter(
        [(1, "B"), (2, "A")]
    )
    notice = repair.notices().first()
    assert notice.nome_ponto == " mr43 "
    assert notice.losers == "Nome: MR43 | Projeto: 1332 | ObjectID: 1 | GlobalID: A"
    columns = [
        "base_globalid",
        "ocupacao_globalid",
        "fotos_pano",
        "fotos_bolha",
        "fotos_croqui",
    ]
    assert values(repair.after_check("1332", "MR43"), *columns) == Counter(
        [("B", "O1", 2, 3, 0), ("B", "O2", 0, 0, 0)]
    )


def test_failed_check_leaves_data_unchanged_on_commit(spellings):
    repair = merge_exact(spellings, "1333", "MR 24", commit=True)
    assert repair.report.first().status == "too_few_rows"
    assert spellings.reopen().snapshot.number == 0
    assert values(repair.points) == values(spellings.points)


@pytest.mark.parametrize(
    "names", ["MR 24 , mr24,MR-24", ["MR 24", " mr24", "MR-24", "MR,24"]]
)
def test_merge_aliases_merges_listed_names_and_renames_survivor(spellings, names):
    repair = merge_aliases(spellings, "1333,1333 2", names, "1333", "Mr 24")
    assert values(repair.points, "globalid", "projeto", "nome_ponto") == Counter(
        [("B", "1333", "Mr 24"), ("D", "1333", "MR 240")]
    )
    assert values(repair.occupations, "parentglobalid") == Counter("BBBD")


def test_preview_shows_matches_of_overly_broad_pattern(spellings):
    repair = merge_patterns(spellings, ["1333%"], ["MR%24%"], "1333", "MR 24")
    assert ("MR 240", 1) in values(repair.preview(), "nome_ponto", "losers")
    assert values(repair.points, "globalid", "nome_ponto") == Counter([("B", "MR 24")])
