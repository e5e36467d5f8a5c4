"""Audit queries over a directory of tables. All queries read current rows only."""

from pyspark.sql import DataFrame, SparkSession

from onemark.audit import duplicates, estimates, links, quality
from onemark.sources.register import Register


def find_points(
    spark: SparkSession, data_dir: str, project: str = "%4870%", point: str = "%rn 12%"
) -> DataFrame:
    """Search the points by project and name patterns, ignoring case, oldest first."""
    return duplicates.find_points(Register.open(spark, data_dir).points, project, point)


def count_points(
    spark: SparkSession, data_dir: str, project: str = "4870", point: str = "SEDE 1"
) -> DataFrame:
    """Count the records for a point name, given in upper case, within a project."""
    points = Register.open(spark, data_dir).points_named([project], [point])
    return duplicates.count_points(points, project, point)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate point names within each project, largest group first."""
    return duplicates.duplicate_groups(Register.open(spark, data_dir).points)


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the points in each duplicate group by age and add the survivor's id."""
    return duplicates.rank_duplicates(Register.open(spark, data_dir).points)


def rank_point(
    spark: SparkSession, data_dir: str, project: str = "4870", point: str = "SEDE 1"
) -> DataFrame:
    """Rank the records for a point name, given in upper case, by age and add the survivor's id."""
    points = Register.open(spark, data_dir).points_named([project], [point])
    return duplicates.rank_point(points, project, point)


def key_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups that a repair merges but the duplicate report splits by project casing."""
    return duplicates.key_disagreements(Register.open(spark, data_dir).points)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of each project's duplicate groups for manual review."""
    return duplicates.review_sample(Register.open(spark, data_dir).points, size, seed)


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos by kind for each point and occupation."""
    register = Register.open(spark, data_dir)
    return links.photo_counts(register.points, register.occupations, register.photos)


def attachment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each attachment to its photo, occupation and point."""
    return links.attachment_lineage(*_load_register_tables(spark, data_dir))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List points without an occupation, and orphaned occupations, photos and attachments."""
    return links.link_audit(*_load_register_tables(spark, data_dir))


def point_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupations, photos and attachments linked to each point."""
    return links.point_inventory(*_load_register_tables(spark, data_dir))


def repeated_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate images, which indicate resubmitted forms."""
    return links.repeated_images(Register.open(spark, data_dir).attachments)


def project_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize registration errors per project to help prioritize repairs."""
    register = Register.open(spark, data_dir)
    return quality.project_quality(register.points, register.occupations)


def duplicates_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user duplicated a point instead of adding an occupation to it."""
    return quality.duplicates_by_user(Register.open(spark, data_dir).points)


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the descriptions, mark types and crew names lost if only the oldest point is kept."""
    return quality.attribute_conflicts(Register.open(spark, data_dir).points)


def approx_duplicate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct names and ids per project and overall, to size a repair."""
    return estimates.estimate_distinct_counts(Register.open(spark, data_dir).points)


def approx_duplicate_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the original-to-duplicate delay, to distinguish resubmissions from return visits."""
    return estimates.estimate_duplicate_delay(Register.open(spark, data_dir).points)


def approx_busy_points(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find points with a large share of all occupations. Repairing them rewrites the most rows."""
    return estimates.find_frequent_parents(
        Register.open(spark, data_dir).occupations, share
    )


def _load_register_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    register = Register.open(spark, data_dir)
    return register.points, register.occupations, register.photos, register.attachments
