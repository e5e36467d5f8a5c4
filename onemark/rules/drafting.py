"""Generate draft alias rules from names that differ only in spaces, punctuation or accents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import KEY, WORD_CHARACTERS, folded, with_match_key, loose
from onemark.operators.joins import count_by, skew_join
from onemark.operators.ordered import rank_rows
from onemark.sources.register import Register

SPELLINGS = "spelling_groups"
DRAFT_RULES = "draft_alias_rules"


def spelling_groups(points: DataFrame) -> DataFrame:
    """Find names with multiple spellings in each project; the most frequent becomes canonical."""
    named_points = with_match_key(points).where(
        F.col("name_key").rlike(f"[{WORD_CHARACTERS}]")
    )
    return (
        count_by(named_points, KEY, "rows")
        .groupBy(
            F.col("project_key").alias("projeto"), loose("name_key").alias("loose_name")
        )
        .agg(
            F.sort_array(F.collect_list("name_key")).alias("spellings"),
            F.min_by("name_key", F.struct(-F.col("rows"), "name_key")).alias(
                "canonical_point"
            ),
            F.sum("rows").alias("points"),
        )
        .where(F.size("spellings") > 1)
    )


def to_alias_rules(groups: DataFrame, points: DataFrame) -> DataFrame:
    """Convert `spelling_groups` to a rule table. Lists are arrays, as spellings may contain commas.

    Duplicate reports are case-sensitive on project, so rules use its most frequent stored spelling.
    """
    variants = points.select(
        folded("projeto").alias("projeto"), F.trim("projeto").alias("form")
    )
    most_frequent = F.min_by("form", F.struct(-F.col("rows"), "form")).alias(
        "canonical_project"
    )
    projects = (
        count_by(variants, variants.columns, "rows")
        .groupBy("projeto")
        .agg(most_frequent)
    )
    ranked_groups = rank_rows(groups, [], F.struct("projeto", "loose_name"))
    return skew_join(ranked_groups, projects, "projeto").select(
        F.col("position").alias("rule_id"),
        F.array("projeto").alias("projects"),
        F.col("spellings").alias("points"),
        "canonical_project",
        "canonical_point",
    )


def draft_alias_rules(register: Register) -> Register:
    """Publish `SPELLINGS` and `DRAFT_RULES` for manual review, without modifying any points."""
    draft = register.draft()
    groups = draft.write(SPELLINGS, spelling_groups(register.points))
    draft.write(DRAFT_RULES, to_alias_rules(groups, register.points))
    return register.at(draft.publish())
