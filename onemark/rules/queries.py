"""Repair rule reports, exposed as read-only queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from onemark.plans.selection import by_alias_rules, by_pattern_rules
from onemark.rules import drafting, overlaps, review
from onemark.sources.register import Register


def validate_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias rules that would blank a name, match unnamed points or create a duplicate."""
    register = Register.open(spark, data_dir)
    return review.validate_alias_rules(register.table("alias_rules"), register.points)


def expand_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (project, name) pair in an alias rule with its count of matching points."""
    register = Register.open(spark, data_dir)
    return review.expand_alias_rules(register.table("alias_rules"), register.points)


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of alias or pattern rules that select the same point."""
    register = Register.open(spark, data_dir)
    return overlaps.rule_overlaps(
        alias=by_alias_rules(register.points, register.table("alias_rules")),
        pattern=by_pattern_rules(register.points, register.table("pattern_rules")),
    )


def rule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping alias rules into single repairs with one survivor each."""
    register = Register.open(spark, data_dir)
    return overlaps.rule_components(
        by_alias_rules(register.points, register.table("alias_rules"))
    )


def suggest_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft alias rules for names that differ only in spaces, punctuation or accents."""
    return drafting.draft_alias_rules(Register.open(spark, data_dir)).table(
        drafting.SPELLINGS
    )
