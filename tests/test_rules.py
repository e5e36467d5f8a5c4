"""Tests that an ordered merge of interacting rules matches applying them sequentially."""

import random
from collections import Counter
from itertools import combinations

import pytest

from onemark.operators.ordered import SLICE_ROWS_SETTING
from onemark.plans.selection import by_alias_rules
from onemark.repair import in_order
from onemark.repair.in_order import merge_rules_in_order
from onemark.rules.overlaps import rule_overlaps
from tests.brute_force import current, run_rules_in_order
from tests.tables import point, read_rows, rule, make_occupations, values

REPORT_COLUMNS = [
    "rule_id",
    "status",
    "members",
    "survivor_row_id",
    "rows_deleted",
    "children_moved",
]


def apply_rules_sequentially(folder):
    points = current(folder)
    occupations = current(folder, "occupations_history")
    report = run_rules_in_order(read_rows(folder, "alias_rules"), points, occupations)
    return Counter(report), *(
        Counter(tuple(r.values()) for r in t) for t in (points, occupations)
    )


@pytest.fixture
def stepped(monkeypatch):
    """Check an ordered merge against `apply_rules_sequentially`; return the steps run in Python."""
    original_step_through = in_order._step_through
    calls = []

    def spy_step_through(point_groups_df, steps_df):
        calls.append((point_groups_df.count(), sorted(values(steps_df, "rule_id"))))
        return original_step_through(point_groups_df, steps_df)

    def merge_and_verify(tables):
        repair = merge_rules_in_order(tables, tables.table("alias_rules"), commit=True)
        after = values(repair.register.points), values(repair.register.occupations)
        assert (
            values(repair.report, *REPORT_COLUMNS),
            *after,
        ) == apply_rules_sequentially(tables.source.root)
        return calls

    monkeypatch.setattr(in_order, "_step_through", spy_step_through)
    return merge_and_verify


@pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])
@pytest.mark.parametrize("query", ["merge_rules_in_order"])
def test_ordered_merge_report_matches_sequential_execution(rows, datasets, dataset):
    assert Counter(map(tuple, rows)) == apply_rules_sequentially(datasets[dataset])[0]


@pytest.mark.parametrize(
    "hot_rules", [False, True], ids=["even", "a third on one name"]
)
def test_long_merge_and_rename_chains_match_sequential_execution(register, hot_rules):
    rng = random.Random(5)

    def random_name():
        return f"N{rng.randrange(80)}"

    ids = [None, *[f"B{n}" for n in range(200)]]
    tables = register(
        [
            point(rng.choice(ids), rng.choice([None, 1, 2, 3]), random_name())
            for _ in range(200)
        ],
        make_occupations(*rng.choices(ids, k=550)),
        alias_rules=[
            rule(
                "1332",
                f"{random_name()},{random_name()}{suffix}",
                rng.choice(["1332"] * 9 + [None]),
                random_name(),
            )
            for suffix in ([",N0" if hot_rules else "", "", ""] * 50)
        ],
    )
    repair = merge_rules_in_order(tables, tables.table("alias_rules"), commit=True)
    report, points, occupations = apply_rules_sequentially(tables.source.root)
    assert {row[1] for row in report} == {
        "ok",
        "no_match",
        "null_id",
        "childless_loser",
    }
    assert values(repair.report, *REPORT_COLUMNS) == report
    assert values(repair.register.points) == points
    assert values(repair.register.occupations) == occupations


def test_only_interacting_rules_run_sequentially(register, stepped):
    rule_specs = [("a,none", "same"), ("b,none", "same"), ("c", "d"), ("d", "a")]
    tables = register(
        [point(name.upper(), 1, name) for name in "abcd"],
        make_occupations(*"ABCD"),
        alias_rules=[
            rule("1332", aliases, "1332", canonical)
            for aliases, canonical in rule_specs
        ],
    )
    assert stepped(tables) == [(2, [4])]


def test_rules_on_hot_key_collapse_into_one_python_step(register, stepped, configure):
    """Interleave the rules for seven hot keys, each with a different rule pattern."""
    configure({SLICE_ROWS_SETTING: "10"})
    rng = random.Random(1)
    patterns = [
        ("repeated", "repeated"),
        ("left", "gone{n}"),
        ("absorbing,a{n}", "absorbing"),
        ("emptied,e{n}", "e{n}"),
        ("null id,n{n}", "null id"),
        ("childless,c{n}", "childless"),
        ("f{n}", "fed"),
    ]
    rule_specs = [
        [text.format(n=n) for text in pattern]
        for n in range(150)
        for pattern in patterns
    ]
    rule_specs[500:500], rule_specs[1000:1000] = [["fed", "fed"]], [["fed", "away"]]
    names = sorted({name for aliases, _ in rule_specs for name in aliases.split(",")})
    points = [
        point(f"{name} {k}", rng.randint(2, 28), name)
        for name in names
        for k in range(2)
    ]
    points = rng.sample(points, len(points) * 3 // 4)
    tables = register(
        [
            *points,
            point(None, 1, "null id"),
            *[point(globalid, 29, "childless") for globalid in "XY"],
        ],
        make_occupations(
            *[p["globalid"] for p in points for _ in range(rng.randint(1, 2))]
        ),
        alias_rules=[
            rule("1332", aliases, "1332", canonical)
            for aliases, canonical in rule_specs
        ],
    )
    [(group_count, steps)] = stepped(tables)
    assert group_count <= 2 * len(patterns) and len(steps) <= len(patterns) + 1


def test_collapsed_rules_are_recomputed_when_split_by_childless_point(
    register, stepped
):
    created_days = {"hot": 5, "older": 1, "younger": 9, "oldest": 1}
    tables = register(
        [point(name, created, name) for name, created in created_days.items()],
        make_occupations("older", "younger", "oldest"),
        alias_rules=[
            rule("1332", f"hot,{name}", "1332", "hot") for name in created_days
        ],
    )
    assert [steps for _, steps in stepped(tables)] == [[4], [1, 2, 3, 4]]


def test_randomly_interleaved_rules_match_sequential_execution(
    register, stepped, configure
):
    configure({SLICE_ROWS_SETTING: "10"})
    rng = random.Random(2)
    points = []
    parent_ids = []
    rules = []
    for project in map(str, range(150)):
        ids = [f"{project} {n}" for n in range(rng.choice([12, 300]))]
        names = [f"N{n}" for n in range(rng.choice([5, 40]))]
        for name in [*names[:2], *rng.choices(names, k=rng.choice([4, 30]))]:
            globalid = rng.choice(ids) if rng.random() < 0.97 else None
            points.append(point(globalid, rng.choice([None, 1, 2, 3]), name, project))
            parent_ids += [globalid] * rng.choice([0, 1, 1, 1, 1, 2])
        for _ in range(14):
            aliases = ",".join(
                rng.choices(names[:2], [5, 1]) + rng.sample(names, rng.randrange(2))
            )
            canonical = rng.choice(
                [*[names[0]] * 5, names[1], rng.choice(names), "away", None]
            )
            rules.append(rule(project, aliases, project, canonical))
    stepped(
        register(
            points,
            make_occupations(*parent_ids),
            alias_rules=rng.sample(rules, len(rules)),
        )
    )


def test_rule_overlaps_reports_each_pair_of_duplicate_rules_once(register):
    tables = register(
        [point("A"), point(None)], alias_rules=[rule("1332", "MR43")] * 300
    )
    overlaps_df = rule_overlaps(
        alias=by_alias_rules(tables.points, tables.table("alias_rules"))
    )
    assert values(
        overlaps_df, "left_rule_id", "right_rule_id", "shared_claims"
    ) == Counter((*pair, 2) for pair in combinations(range(1, 301), 2))
