"""Read-only duplicate detection queries over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from onemark.matching import clusters, learned, names, screening, sites
from onemark.sources.register import Register

HELD_OUT_FROM = datetime(2026, 1, 24)


def screen_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check newly registered points for duplicates in the register and within the batch."""
    register = Register.open(spark, data_dir)
    return screening.screen_new_points(register.table("point_edits"), register.points)


def near_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: names within a project with the same digits and edit distance 1."""
    return names.near_name_pairs(Register.open(spark, data_dir).points)


def project_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects named `<another project> <suffix>` and count the point names they share."""
    return names.project_variants(Register.open(spark, data_dir).points)


def suggest_missing_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each missing project from the same user's nearest registration in time."""
    return names.suggest_missing_project(Register.open(spark, data_dir).points)


def approx_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate site descriptions to detect a mark registered under different names."""
    return sites.similar_sites(Register.open(spark, data_dir).points)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points transitively linked by name or id, and select one survivor per cluster."""
    return clusters.identity_clusters(Register.open(spark, data_dir).points)


def learned_pair_matcher(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Score all reviewed pairs, even undecided ones, with a matcher trained on earlier reviews."""
    register = Register.open(spark, data_dir)
    register = learned.score_reviews(
        register, register.table("pair_reviews"), held_out_from
    )
    return register.table(learned.SCORED_REVIEWS).drop("same_point")


def learned_point_clusters(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Cluster records that a trained matcher predicts are one mark despite spelling differences."""
    register = Register.open(spark, data_dir)
    register = learned.propose_clusters(
        register, register.table("pair_reviews"), held_out_from
    )
    return register.table(learned.PROPOSED_CLUSTERS)
