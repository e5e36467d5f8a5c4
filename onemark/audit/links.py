"""Joins and referential integrity checks across points, occupations, photos and attachments.

Ids are compared exactly, and nulls never match. Ids are not guaranteed to be unique, so each level
is aggregated or deduplicated first to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import min_age_sort_key
from onemark.operators.joins import (
    select_as,
    count_by,
    anti_join,
    skew_join,
    stack,
    left_join_children,
)
from onemark.schemas import PHOTO_KINDS

_IDS = ["row_id", "objectid", "globalid"]
_ATTACHMENT_METRICS = ["attachments", "image_bytes"]

POINT_COLUMNS = [f"base_{column}" for column in _IDS]
OCCUPATION_COLUMNS = [f"ocupacao_{column}" for column in _IDS]
PHOTO_COUNTS = [f"fotos_{kind}" for kind in PHOTO_KINDS]


def join_occupations(points: DataFrame, occupations: DataFrame) -> DataFrame:
    """Left join points to their occupations. Points without any get null occupation columns.

    The id columns are renamed to `POINT_COLUMNS` and `OCCUPATION_COLUMNS`.
    """
    parents = points.withColumn("link", F.col("globalid"))
    children = occupations.selectExpr(
        *_IDS, "parentglobalid", "parentglobalid AS link", "created_date AS occupied"
    )
    return left_join_children(
        parents.withColumnsRenamed(dict(zip(_IDS, POINT_COLUMNS))),
        children.withColumnsRenamed(dict(zip(_IDS, OCCUPATION_COLUMNS))),
        "link",
    ).drop("link")


def photo_counts(
    points: DataFrame,
    occupations: DataFrame,
    photos: DataFrame,
    *,
    oldest_first: bool = False,
) -> DataFrame:
    """Count photos by kind for each point and occupation."""
    counts = photos.groupBy(F.col("parentglobalid").alias("ocupacao_globalid")).agg(
        *_photo_counts_by_kind()
    )
    joined = skew_join(
        join_occupations(points, occupations), counts, "ocupacao_globalid", "left"
    )
    if oldest_first:
        sort_columns = [
            "created_date",
            "base_objectid",
            "occupied",
            "ocupacao_objectid",
        ]
        joined = joined.orderBy(*map(F.asc_nulls_last, sort_columns))
    point_columns = [*POINT_COLUMNS, "projeto", "nome_ponto"]
    occupation_columns = [*OCCUPATION_COLUMNS, "parentglobalid"]
    return joined.select(*point_columns, *occupation_columns, *PHOTO_COUNTS).fillna(
        0, PHOTO_COUNTS
    )


def attachment_lineage(
    points: DataFrame, occupations: DataFrame, photos: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Return distinct complete attachment-to-point paths. Names come from the oldest point row."""
    lineage = attachments.select(
        F.col("rel_globalid").alias("foto_globalid"),
        "attachment_id",
        "file_name",
        _image_bytes(),
    )
    key_columns = ["globalid", "parentglobalid"]
    parent_tables = [
        photos.select(*key_columns, "kind")
        .toDF("foto_globalid", "ocupacao_globalid", "kind")
        .distinct(),
        occupations.select(key_columns)
        .toDF("ocupacao_globalid", "base_globalid")
        .distinct(),
        points.groupBy(F.col("globalid").alias("base_globalid")).agg(
            min_age_sort_key("projeto", "nome_ponto").alias("point")
        ),
    ]
    for parent_table in parent_tables:
        lineage = skew_join(lineage, parent_table, parent_table.columns[0])
    return lineage.select(
        "base_globalid",
        "ocupacao_globalid",
        "kind",
        "foto_globalid",
        "attachment_id",
        "file_name",
        "image_bytes",
        "point.projeto",
        "point.nome_ponto",
    )


def find_orphaned_occupations(occupations: DataFrame, points: DataFrame) -> DataFrame:
    """Return occupations whose parent id is null or matches no point."""
    return anti_join(occupations, select_as(points, "globalid", "parentglobalid"))


def link_audit(
    points: DataFrame, occupations: DataFrame, photos: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Report childless points and orphaned rows at each level. Only direct links are checked."""
    null_id = F.lit(None).cast("string")
    childless_points = anti_join(
        points, select_as(occupations, "parentglobalid", "globalid")
    )
    findings = [
        childless_points.select(F.lit("bases"), "row_id", "globalid", null_id),
        find_orphaned_occupations(occupations, points).select(
            F.lit("occupations"), "row_id", "globalid", "parentglobalid"
        ),
        anti_join(photos, select_as(occupations, "globalid", "parentglobalid")).select(
            F.concat(F.lit("photos_"), "kind"), "objectid", "globalid", "parentglobalid"
        ),
        anti_join(attachments, select_as(photos, "globalid", "rel_globalid")).select(
            F.lit("attachments"), "attachment_id", null_id, "rel_globalid"
        ),
    ]
    columns = ["table_name", "row_ref", "globalid", "parent_id"]
    problem = F.when(F.col("table_name") == "bases", "childless").otherwise("orphan")
    finding_counts = count_by(
        stack(finding.toDF(*columns) for finding in findings), columns, "copies"
    )
    return finding_counts.select(*columns, problem.alias("problem"), "copies")


def aggregate_child_totals(
    occupations: DataFrame,
    group_keys: list[str],
    photos: DataFrame,
    attachments: DataFrame,
) -> DataFrame:
    """Total occupations, photos and attachments by `group_keys`, counting rows once per group."""
    group_occupations = occupations.select(
        *group_keys, F.col("globalid").alias("occupation")
    ).distinct()
    is_unshared = F.isnull("shared_photo")
    attachment_aggs = [
        F.when(is_unshared, F.sum(metric)).otherwise(F.max(metric)).alias(metric)
        for metric in _ATTACHMENT_METRICS
    ]
    metrics = [*PHOTO_COUNTS, *_ATTACHMENT_METRICS]
    child_totals = (
        skew_join(
            group_occupations,
            _aggregate_by_occupation(photos, attachments),
            "occupation",
        )
        .groupBy(*group_keys, "shared_photo")
        .agg(*_sums(PHOTO_COUNTS), *attachment_aggs)
        .groupBy(group_keys)
        .agg(*_sums(metrics))
    )
    return (
        occupations.groupBy(group_keys)
        .agg(
            F.count("*").alias("occupations"),
            F.max("created_date").alias("last_occupied"),
        )
        .join(child_totals, group_keys, "left")
        .fillna(0, metrics)
        .withColumn("photos", sum(map(F.col, PHOTO_COUNTS)))
    )


def point_inventory(
    points: DataFrame, occupations: DataFrame, photos: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Return each point with its occupation, photo and attachment totals."""
    totals = aggregate_child_totals(
        occupations, ["parentglobalid"], photos, attachments
    )
    metrics = [*PHOTO_COUNTS, *_ATTACHMENT_METRICS]
    point_columns = ["row_id", "globalid", "projeto", "nome_ponto"]
    totals = totals.withColumnRenamed("parentglobalid", "globalid")
    return (
        skew_join(points, totals, "globalid", "left")
        .select(*point_columns, "occupations", "last_occupied", *metrics)
        .fillna(0, ["occupations", *metrics])
    )


def repeated_images(attachments: DataFrame) -> DataFrame:
    """Find images with identical content. SHA-256 digests are shuffled instead of the images."""
    return (
        attachments.where(F.octet_length("image") > 0)
        .groupBy(F.unhex(F.sha2("image", 256)), _image_bytes())
        .agg(
            F.min("attachment_id").alias("first_attachment_id"),
            F.count("*").alias("copies"),
            F.count_distinct("rel_globalid").alias("photos"),
        )
        .where(F.col("copies") > 1)
        .select("first_attachment_id", "copies", "photos", "image_bytes")
        .withColumn("surplus_bytes", F.col("image_bytes") * (F.col("copies") - 1))
    )


def _aggregate_by_occupation(photos: DataFrame, attachments: DataFrame) -> DataFrame:
    """Aggregate photo and attachment totals by `occupation` id.

    A photo id linked to several occupations gets separate rows, keyed by `shared_photo`, so that a
    rollup over those occupations can avoid double-counting its attachments.
    """
    photos = photos.withColumnsRenamed(
        {"parentglobalid": "occupation", "globalid": "photo"}
    )
    attachment_metrics = attachments.select(
        "rel_globalid", F.lit(1), _image_bytes()
    ).toDF("photo", *_ATTACHMENT_METRICS)
    is_shared = F.min("occupation") != F.max("occupation")
    totals_by_photo = (
        photos.groupBy("photo")
        .agg(F.when(is_shared, F.col("photo")).alias("shared_photo"))
        .join(
            attachment_metrics.groupBy("photo").agg(*_sums(_ATTACHMENT_METRICS)),
            "photo",
        )
    )
    photo_counts = photos.groupBy("occupation", "photo").agg(*_photo_counts_by_kind())
    return (
        skew_join(photo_counts, totals_by_photo, "photo", "left")
        .groupBy("occupation", "shared_photo")
        .agg(*_sums([*PHOTO_COUNTS, *_ATTACHMENT_METRICS]))
    )


def _photo_counts_by_kind() -> list[Column]:
    return [
        F.count_if(F.col("kind") == kind).alias(f"fotos_{kind}") for kind in PHOTO_KINDS
    ]


def _sums(columns: list[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _image_bytes() -> Column:
    return F.octet_length("image").cast("long").alias("image_bytes")
