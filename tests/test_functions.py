"""Edge case tests for name normalization and pattern matching."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from onemark.audit.duplicates import (
    count_points,
    duplicate_groups,
    find_points,
    rank_duplicates,
)
from onemark.functions.names import folded, loose, split_list
from onemark.history.backlog import compute_duplicate_backlog
from onemark.plans.selection import by_pattern_rules
from tests.tables import point, rule, values

NAMES = ["RN 15", " rn 150", "RN_15", "RN%", "RN\\", "R\nN", "Ação😀", "", None]

# Maps each pattern to the entries of NAMES that it should match.
MATCHES = {
    "%RN 15%": ["RN 15", " rn 150"],
    "rn_15": ["RN 15", "RN_15"],
    "RN\\_15": ["RN_15"],
    "RN\\%": ["RN%"],
    "RN\\\\": ["RN\\"],
    "\\R\\N\\ 15": ["RN 15"],
    "RN\\": [],
    "RN\\\\\\": [],
    " RN 150": [],
    "R_N": ["R\nN"],
    "R.N": [],
    "AÇÃO_": ["Ação😀"],
    "%😀": ["Ação😀"],
    "": [""],
    "%": NAMES[:-1],
    None: [],
}


@pytest.fixture
def named(register):
    return register(
        [point(None, name=name, project=name) for name in NAMES],
        pattern_rules=[rule([pattern], [pattern]) for pattern in MATCHES],
    )


def test_pattern_rules_table_matches_expected_names(named):
    members = by_pattern_rules(named.points, named.table("pattern_rules")).members
    assert values(members, "rule_id", "nome_ponto") == Counter(
        (rule_id, name)
        for rule_id, names in enumerate(MATCHES.values(), 1)
        for name in names
    )


@pytest.mark.parametrize(
    "function, text, expected",
    [
        (folded, " \tação  1  ", "\tAÇÃO  1 "),
        (loose, " Vér-tiçe\t07 ", "VERTICE07"),
        (split_list, " MR 24 ,\tMR24,", [" MR 24", "MR24", ""]),
    ],
)
def test_name_normalization_and_splitting(spark, function, text, expected):
    assert spark.range(1).select(function(F.lit(text))).first()[0] == expected


def test_find_points_normalizes_arguments_but_count_points_does_not(register):
    points = register([point("A", name=" Mr43")]).points
    assert count_points(points, "1332", "MR43").first().quantidade == 1
    assert count_points(points, "1332", "mr43").first().quantidade == 0
    assert find_points(points, "1332", "mr43").count() == 1


def test_reports_are_case_sensitive_on_project_and_only_ranking_groups_nulls(register):
    points = register(
        [point("A", project=name) for name in ("Obra", "OBRA", None, None)]
    ).points
    assert duplicate_groups(points).isEmpty()
    assert values(rank_duplicates(points), "row_id", "ordem") == Counter(
        [(3, 1), (4, 2)]
    )


def test_backlog_spans_any_number_of_months(register):
    history = register(
        [
            point("A", gdb_from_date=datetime(2009, 5, 5)),
            point(
                "B",
                gdb_from_date=datetime(2014, 12, 1),
                gdb_to_date=datetime(2020, 2, 1),
            ),
        ]
    ).point_history
    months = [
        date(year, month, 1) for year in range(2010, 2021) for month in range(1, 13)
    ]
    duplicate_counts = [
        int(date(2014, 12, 1) <= month < date(2020, 2, 1)) for month in months
    ]
    assert values(compute_duplicate_backlog(history, months[0], months[-1])) == Counter(
        (month, 1 + count, count, count)
        for month, count in zip(months, duplicate_counts)
    )
