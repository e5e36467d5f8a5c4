"""Find, count and rank duplicate points.

Pass current points only: the stored table also holds each record's earlier versions, which would
all look like duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onemark.functions.age import age_sort_key
from onemark.functions.names import (
    KEY,
    has_key,
    key_display_columns,
    with_match_key,
    report_key,
)
from onemark.functions.patterns import matches_any
from onemark.operators.joins import count_by
from onemark.operators.ordered import rank_rows
from onemark.schemas import POINT, POINT_IDENTITY

SUMMARY = [*POINT_IDENTITY, "created_user"]


def find_points(
    points: DataFrame, project_pattern: str, point_pattern: str
) -> DataFrame:
    """Return points whose project and name match the patterns, ignoring case, oldest first."""
    is_match = matches_any("projeto", project_pattern) & matches_any(
        "nome_ponto", point_pattern
    )
    return points.where(is_match).select(SUMMARY).orderBy(age_sort_key())


def count_points(points: DataFrame, project: str, point_name: str) -> DataFrame:
    """Count the points with the given report key. The arguments are not normalized."""
    return points.where(_matches_report_key(project, point_name)).agg(
        F.count("*").alias("quantidade")
    )


def duplicate_groups(points: DataFrame) -> DataFrame:
    """Return the report keys shared by two or more points, largest group first."""
    return (
        count_by(points.where(has_key()).withColumns(report_key()), KEY, "quantidade")
        .where(F.col("quantidade") > 1)
        .select(*key_display_columns(), "quantidade")
        .orderBy(F.desc("quantidade"), "projeto", "nome_ponto")
    )


def rank_duplicates(points: DataFrame) -> DataFrame:
    """Rank the points in each duplicate group by age and add the survivor's id.

    Null names are grouped too, so duplicate unnamed points are also reported.
    """
    return (
        _rank_by_age(points)
        .where(F.col("quantidade") > 1)
        .orderBy(F.asc_nulls_last("projeto"), F.asc_nulls_last("nome_ponto"), "ordem")
    )


def rank_point(points: DataFrame, project: str, point_name: str) -> DataFrame:
    """Rank one report key's points by age, even if only one matches. Arguments are used as is."""
    return _rank_by_age(points.where(_matches_report_key(project, point_name))).orderBy(
        "ordem"
    )


def key_disagreements(points: DataFrame) -> DataFrame:
    """Return groups that a repair merges but `duplicate_groups` splits by project casing."""
    variant_counts = count_by(
        with_match_key(points).withColumn("form", F.trim("projeto")),
        [*KEY, "form"],
        "rows",
    )
    return (
        variant_counts.groupBy(key_display_columns())
        .agg(
            F.sort_array(F.collect_list("form")).alias("project_forms"),
            F.sum("rows").alias("members"),
            F.count_if(F.col("rows") == 1).alias("unreported"),
        )
        .where(F.size("project_forms") > 1)
    )


def review_sample(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` duplicate groups per project for review, uniformly and reproducibly."""
    groups = count_by(with_match_key(points), KEY, "members").where(
        F.col("members") > 1
    )
    sample_window = Window.partitionBy("project_key").orderBy(
        F.xxhash64(F.lit(seed), *KEY), "name_key"
    )
    # Filtering on the row number lets each task keep only its top N per project before the shuffle.
    sampled = groups.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= size
    )
    project, name = key_display_columns()
    return sampled.join(
        count_by(groups, "project_key", "project_groups"), "project_key"
    ).select(project, F.col("draw").cast("long"), "project_groups", name, "members")


def _matches_report_key(project: str, point_name: str) -> Column:
    project_key, name_key = report_key().values()
    return (project_key == project) & (name_key == point_name)


def _rank_by_age(points: DataFrame) -> DataFrame:
    return rank_rows(
        points.withColumns(report_key()), KEY, age_sort_key("globalid")
    ).select(
        "row_id",
        *POINT,
        F.col("group_size").alias("quantidade"),
        F.col("position").alias("ordem"),
        F.col("first.globalid").alias("globalid_base_mantida"),
    )
