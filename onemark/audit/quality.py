"""Data quality reports on the sources of registration errors and the values a merge would lose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import age_sort_key, min_age_sort_key
from onemark.functions.names import (
    KEY,
    normalize_or_null,
    has_key,
    key_display_columns,
    with_match_key,
    match_key,
)
from onemark.operators.joins import skew_join, stack, with_group_aggregates

DESCRIPTIVE_COLUMNS = ("local_ponto", "tipo_ponto", "cadastrador")


def project_quality(points: DataFrame, occupations: DataFrame) -> DataFrame:
    """Compute data quality metrics per project. Null and blank projects get separate rows."""
    occupied_ids = occupations.select("parentglobalid", F.lit(True)).toDF(
        "globalid", "occupied"
    )
    checks = {
        "unnamed": F.isnull(normalize_or_null("nome_ponto")),
        "without_id": F.isnull("globalid"),
        "undated": F.isnull("created_date"),
        "childless": F.isnull("occupied"),
    }
    counts_by_key = (
        skew_join(points, occupied_ids.distinct(), "globalid", "left")
        .withColumns(match_key())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )
    has_duplicates = (
        F.isnotnull("project_key") & F.isnotnull("name_key") & (F.col("rows") > 1)
    )
    return (
        counts_by_key.groupBy(F.col("project_key").alias("projeto"))
        .agg(
            F.sum("rows").alias("points"),
            *[F.sum(name).alias(name) for name in checks],
            F.count_if(has_duplicates).alias("duplicate_groups"),
            F.sum(F.when(has_duplicates, F.col("rows") - 1).otherwise(0)).alias(
                "surplus"
            ),
        )
        .withColumn("duplicate_rate", F.col("surplus") / F.col("points"))
    )


def duplicates_by_user(points: DataFrame) -> DataFrame:
    """Count the duplicates each user created, and how many duplicate that user's own points.

    Every keyed point is a duplicate except each key's original, so the originals are subtracted
    rather than joined back to the points.
    """
    point_counts = points.select(
        "created_user",
        F.lit(1).alias("points"),
        has_key().cast("int").alias("duplicates"),
    )
    originals = (
        with_match_key(points)
        .groupBy(*KEY, "created_user")
        .agg(F.count("*").alias("points"), min_age_sort_key().alias("oldest"))
        .groupBy(KEY)
        .agg(F.min_by(F.struct("created_user", "points"), "oldest").alias("share"))
        .select("share.*")
        .select(
            "created_user",
            F.lit(-1).alias("duplicates"),
            F.when(F.isnotnull("created_user"), F.col("points") - 1).alias(
                "own_duplicates"
            ),
        )
    )
    metrics = ["points", "duplicates", "own_duplicates"]
    return (
        stack([point_counts, originals])
        .groupBy("created_user")
        .agg(*[F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics])
        .withColumn("duplicate_rate", F.col("duplicates") / F.col("points"))
    )


def attribute_conflicts(
    points: DataFrame, columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Report the values that deleting non-survivors would lose, per duplicate group and column."""
    survivor_agg = {"survivor": F.min_by(F.struct(*columns), age_sort_key())}
    attribute_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            F.col("survivor")[column].alias("survivor_value"),
        )
        for column in columns
    ]
    lost_values = (
        with_group_aggregates(
            with_match_key(points), KEY, survivor_agg, where=F.count("*") > 1
        )
        .select(
            *key_display_columns(),
            age_sort_key().alias("age"),
            F.inline(F.array(attribute_structs)),
        )
        .where(F.isnotnull(normalize_or_null("value")))
        .where(
            ~F.equal_null(
                normalize_or_null("value"), normalize_or_null("survivor_value")
            )
        )
    )
    conflict_kind = F.when(
        F.isnull(normalize_or_null("survivor_value")), "fillable"
    ).otherwise("conflict")
    return lost_values.groupBy(
        "projeto",
        "nome_ponto",
        "column_name",
        conflict_kind.alias("kind"),
        "survivor_value",
    ).agg(
        F.min_by("value", "age").alias("first_lost_value"),
        F.count_distinct(normalize_or_null("value")).alias("lost_values"),
    )
