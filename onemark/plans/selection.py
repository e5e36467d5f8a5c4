"""Group points that represent the same survey mark by exact name, alias list or pattern."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions import patterns
from onemark.functions.names import (
    KEY,
    LIST_SEPARATOR,
    folded,
    with_match_key,
    split_list,
)
from onemark.operators.joins import skew_join
from onemark.schemas import POINT_IDENTITY, RULE

Aliases = str | Sequence[str]


@dataclass(frozen=True)
class Selection:
    """Points assigned to groups of candidate duplicates.

    Attributes:
        points: All current points, selected or not.
        keys: The columns that identify a group.
        members: One row per group and selected point.
        rules: The rules and their canonical names. Every rule is reported, even if it matches
            nothing. None if the groups are simply the names that occur more than once.
        sparse: Whether the members are likely few and expensive to compute. If so, they are
            materialized once and used to filter the other tables early.
        first_rows: The `first_row_id` of points that repairs have given a new `row_id`. It replaces
            `row_id` as the age tiebreaker, so renaming a point does not make it sort as newer.
    """

    points: DataFrame
    keys: list[str]
    members: DataFrame
    rules: DataFrame | None = None
    sparse: bool = False
    first_rows: DataFrame | None = None


def duplicates(points: DataFrame) -> Selection:
    """Select one group per match key."""
    return Selection(points, KEY, with_match_key(points).select(*KEY, *POINT_IDENTITY))


def matches_names(project: str | None, name: str | None) -> Column:
    """Return whether a point has the same match key as the given project and name."""
    same_project = folded("projeto") == folded(F.lit(project))
    return same_project & (folded("nome_ponto") == folded(F.lit(name)))


def by_name(points: DataFrame, project: str, name: str) -> Selection:
    """Select the single group with the match key of the given project and name."""
    return _single_group_selection(points, matches_names(project, name), project, name)


def parse_aliases(aliases: Aliases) -> list[str]:
    """Return the aliases as a list, splitting a string the same way as `split_list`."""
    is_string = isinstance(aliases, str)
    return (
        re.split(LIST_SEPARATOR, aliases, flags=re.ASCII)
        if is_string
        else list(aliases)
    )


def by_aliases(
    points: DataFrame,
    projects: Aliases,
    names: Aliases,
    canonical_project: str,
    canonical_point: str,
) -> Selection:
    """Select a single group of points matching any project alias and any name alias.

    Pass each list as a comma-separated string, or as a sequence if an alias contains a comma.
    """

    def matches_alias(column: str, aliases: Aliases) -> Column:
        alias_array = F.lit(parse_aliases(aliases)).cast("array<string>")
        return F.array_contains(_normalize_spellings(alias_array), folded(column))

    predicate = matches_alias("projeto", projects) & matches_alias("nome_ponto", names)
    return _single_group_selection(
        points, predicate, canonical_project, canonical_point
    )


def by_patterns(
    points: DataFrame,
    projects: Sequence[str],
    names: Sequence[str],
    canonical_project: str,
    canonical_point: str,
) -> Selection:
    """Select a single group of points matching any project pattern and any name pattern."""
    predicate = patterns.matches_any("projeto", projects) & patterns.matches_any(
        "nome_ponto", names
    )
    return _single_group_selection(
        points, predicate, canonical_project, canonical_point
    )


def parse_alias_lists(rules: DataFrame) -> DataFrame:
    """Return the alias rules with both lists as arrays, splitting any stored as strings."""
    dtypes = dict(rules.dtypes)
    string_columns = [
        column for column in ("projects", "points") if dtypes[column] == "string"
    ]
    return rules.withColumns({column: split_list(column) for column in string_columns})


def alias_pairs(rules: DataFrame) -> DataFrame:
    """Explode the alias rules into one row per rule and distinct match key."""
    return (
        parse_alias_lists(rules)
        .select(
            "rule_id",
            "points",
            F.explode(_normalize_spellings("projects")).alias("project_key"),
        )
        .select(
            "rule_id",
            "project_key",
            F.explode(_normalize_spellings("points")).alias("name_key"),
        )
    )


def by_alias_rules(points: DataFrame, rules: DataFrame) -> Selection:
    """Select one group per alias rule, using a single equi-join on the match key."""
    members = skew_join(with_match_key(points), alias_pairs(rules), KEY)
    return _selection_from_rules(points, members, rules)


def by_pattern_rules(points: DataFrame, rules: DataFrame) -> Selection:
    """Select one group per pattern rule, without cross joining rules and points.

    Project patterns are joined to the distinct projects with a literal substring as the blocking
    key. Each point is then tested only against the name patterns of rules matching its project.
    """
    normalized = points.withColumns(
        {
            "project": patterns.searchable("projeto"),
            "name": patterns.searchable("nome_ponto"),
        }
    )
    projects = (
        normalized.select("project")
        .distinct()
        .withColumn("anchor", F.explode(patterns.fragments(F.col("project"))))
    )

    def to_like_patterns(column: str) -> Column:
        return F.array_compact(F.transform(column, patterns.like_pattern))

    def with_literal_runs(pattern: Column) -> Column:
        return F.struct(
            pattern.alias("pattern"), patterns.literal_runs(pattern).alias("runs")
        )

    def matches_name(matcher: Column) -> Column:
        # LIKE recompiles a pattern column for every row; a cheap substring check rejects most names first.
        has_literals = F.forall(
            matcher["runs"], lambda literal: F.col("name").contains(literal)
        )
        return has_literals & F.like("name", matcher["pattern"])

    project_rules = (
        rules.withColumn(
            "tests", F.transform(to_like_patterns("points"), with_literal_runs)
        )
        .select(
            "rule_id", "tests", F.explode(to_like_patterns("projects")).alias("pattern")
        )
        .withColumn("anchor", patterns.anchor(F.col("pattern")))
        .join(projects, "anchor")
        .where(F.like("project", "pattern"))
        .select("rule_id", "project", "tests")
        .distinct()
    )
    members = skew_join(normalized, project_rules, "project").where(
        F.exists("tests", matches_name)
    )
    return _selection_from_rules(points, members, rules)


def by_clusters(points: DataFrame, clusters: DataFrame) -> Selection:
    """Select one group per `onemark.matching` cluster of two or more points.

    Each cluster becomes a rule that uses its survivor's `row_id` as its ID and keeps that row's names.
    """
    labels = clusters.where(F.col("cluster_points") > 1).select(
        "row_id", "survivor_row_id"
    )
    members = points.join(labels.toDF("row_id", "rule_id"), "row_id")
    survivors = members.where(F.col("row_id") == F.col("rule_id"))
    rules = survivors.select("rule_id", "projeto", "nome_ponto").toDF(*RULE)
    return _selection_from_rules(points, members, rules)


def _normalize_spellings(spellings: Column | str) -> Column:
    return F.array_distinct(F.transform(spellings, folded))


def _selection_from_rules(
    points: DataFrame, members: DataFrame, rules: DataFrame
) -> Selection:
    members = members.select("rule_id", *POINT_IDENTITY)
    return Selection(points, ["rule_id"], members, rules.select(*RULE), sparse=True)


def _single_group_selection(
    points: DataFrame, predicate: Column, project: str, name: str
) -> Selection:
    """Select the points matching `predicate` as a single group with `rule_id` 0."""
    names = [F.lit(text).cast("string") for text in (project, name)]
    rule = (
        points.sparkSession.range(1, numPartitions=1).select("id", *names).toDF(*RULE)
    )
    members = points.where(predicate).withColumn("rule_id", F.lit(0).cast("long"))
    return _selection_from_rules(points, members, rule)
