"""Validate hand-written rules before they are applied."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import explode_matching_labels
from onemark.functions.names import (
    KEY,
    normalize_or_null,
    folded,
    key_display_columns,
    with_match_key,
    match_key,
)
from onemark.functions.patterns import like_pattern
from onemark.operators.joins import count_by, skew_join
from onemark.plans.selection import parse_alias_lists, alias_pairs


def validate_alias_rules(rules: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per alias rule and validation problem.

    A `blank_alias`, e.g. from a trailing comma, would match unnamed points. A `rename_collision`
    would give the survivor the match key of an existing point that the rule does not merge.
    """

    def check_either_list(predicate: Callable[[Column, Column], Column]) -> Column:
        """Return whether the predicate holds for either alias list and its canonical name."""
        project_condition = predicate(
            F.transform("projects", folded), F.col("project_key")
        )
        return project_condition | predicate(
            F.transform("points", folded), F.col("name_key")
        )

    def is_unlisted(aliases: Column, canonical: Column) -> Column:
        return canonical.isNotNull() & ~F.array_contains(aliases, canonical).eqNullSafe(
            True
        )

    problem = explode_matching_labels(
        missing_list=check_either_list(lambda aliases, _: aliases.isNull()),
        missing_canonical=check_either_list(
            lambda _, canonical: normalize_or_null(canonical).isNull()
        ),
        blank_alias=check_either_list(lambda aliases, _: F.array_contains(aliases, "")),
        repeated_alias=check_either_list(
            lambda aliases, _: aliases != F.array_distinct(aliases)
        ),
        canonical_unlisted=check_either_list(is_unlisted),
        rename_collision=check_either_list(is_unlisted) & F.isnotnull("bearers"),
    )
    targets = parse_alias_lists(rules).withColumns(
        match_key("canonical_project", "canonical_point")
    )
    point_counts = count_by(with_match_key(points), KEY, "bearers")
    return skew_join(targets, point_counts, KEY, "left").select(
        "rule_id", problem.alias("problem")
    )


def expand_alias_rules(rules: DataFrame, points: DataFrame) -> DataFrame:
    """Return each (project, name) pair in a rule with its count of matching points."""
    return (
        skew_join(
            alias_pairs(rules),
            count_by(with_match_key(points), KEY, "matches"),
            KEY,
            "left",
        )
        .select("rule_id", *key_display_columns(), "matches")
        .fillna(0, "matches")
    )


def invalid_patterns(rules: DataFrame) -> DataFrame:
    """Return the patterns and pattern lists that can never match, each with its `problem`."""
    problem = (
        F.when(F.isnull("position"), "no_patterns")
        .when(F.isnull("pattern"), "null_pattern")
        .when(like_pattern(F.col("pattern")).isNull(), "dangling_backslash")
    )
    return (
        rules.unpivot("rule_id", ["projects", "points"], "list", "patterns")
        .select(
            "rule_id",
            "list",
            F.posexplode_outer("patterns").alias("position", "pattern"),
        )
        .select("rule_id", "list", "pattern", problem.alias("problem"))
        .dropna(subset="problem")
    )
