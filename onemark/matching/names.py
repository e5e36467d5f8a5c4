"""Detect point name typos, project name variants and missing projects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import KEY, normalize_or_null
from onemark.functions.validity import seconds_between
from onemark.operators.joins import count_by, skew_join, stack
from onemark.operators.ordered import with_neighbours


def near_name_pairs(points: DataFrame) -> DataFrame:
    """Return pairs of names within a project that have the same digits and edit distance 1.

    Generates every variant of a name with one non-digit character deleted. A variant that equals
    a full name indicates an insertion; two equal variants with the same deletion position indicate
    a substitution. These joins produce no false candidates, regardless of project size.
    """
    name_counts = count_by(_filled_names(points).dropna(), KEY, "points")
    name_struct = F.struct("name_key", "points")
    pos = F.col("at")
    deletions = (
        name_counts.withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.length("name_key")))
        )
        .where(~F.substring("name_key", pos, 1).between("0", "9"))
        .select(
            "project_key", F.overlay("name_key", F.lit(""), pos, 1), pos, name_struct
        )
        .toDF("project_key", "rest", "at", "one")
        # Size estimates ignore the rows added by explode, so prevent a broadcast join.
        .hint("merge")
    )
    full_names = name_counts.select("project_key", "name_key", name_struct).toDF(
        "project_key", "rest", "other"
    )
    # Deduplicate, since deleting either character of a double letter gives the same variant.
    insertions = (
        skew_join(deletions, full_names, ["project_key", "rest"]).drop("at").distinct()
    )
    substitutions = skew_join(
        deletions,
        deletions.withColumnRenamed("one", "other"),
        ["project_key", "rest", "at"],
    ).where(F.col("one") < F.col("other"))
    left = F.least("one", "other")
    right = F.greatest("one", "other")
    return stack([insertions, substitutions]).select(
        F.col("project_key").alias("projeto"),
        left["name_key"].alias("left_name"),
        right["name_key"].alias("right_name"),
        left["points"].alias("left_points"),
        right["points"].alias("right_points"),
    )


def project_variants(points: DataFrame) -> DataFrame:
    """Find projects named `<another project> <suffix>` and count the point names they share."""
    name_counts = count_by(
        _filled_names(points).dropna(subset="project_key"), KEY, "points"
    )
    projects = name_counts.groupBy("project_key").agg(F.sum("points"))
    pair_keys = ["base_projeto", "variant_projeto"]
    prefix = F.explode(_word_prefixes(F.col("variant_projeto")))

    variants = projects.toDF("variant_projeto", "variant_points").withColumn(
        "base_projeto", prefix
    )
    pairs = skew_join(
        variants, projects.toDF("base_projeto", "base_points"), "base_projeto"
    )
    variant_names = (
        name_counts.select(KEY)
        .toDF("variant_projeto", "name")
        .withColumn("base_projeto", prefix)
    )
    base_names = name_counts.select(KEY).toDF("base_projeto", "name")
    shared_counts = count_by(
        skew_join(variant_names, base_names, base_names.columns),
        pair_keys,
        "shared_names",
    )
    return (
        pairs.join(shared_counts, pair_keys, "left")
        .select(*pair_keys, "base_points", "variant_points", "shared_names")
        .fillna(0, "shared_names")
    )


def suggest_missing_project(points: DataFrame) -> DataFrame:
    """Suggest each missing project from the same user's nearest registration in time.

    Ties are broken by the earlier registration, then by the lower `row_id`.
    """
    points = points.withColumn("project", normalize_or_null("projeto"))
    creation_cols = ["created_user", "created_date"]
    sources = (
        points.dropna(subset=["project", *creation_cols])
        .groupBy(creation_cols)
        .agg(F.min(F.struct("row_id", "created_date", "project")).alias("source"))
    )
    missing = points.where(F.isnull("project")).select(
        "row_id", "objectid", "nome_ponto", *creation_cols
    )
    # Source rows have a null `row_id` here, so they sort before points with the same timestamp.
    timeline = with_neighbours(
        stack([missing, sources]),
        ["created_user"],
        F.struct("created_date", "row_id"),
        F.col("source"),
    )
    ts, prev_ts, next_ts = (
        F.col(f"{prefix}created_date") for prefix in ("", "before.", "after.")
    )
    # A point with a null timestamp sorts first: it has no previous source and must ignore the next.
    next_is_closer = ts.isNotNull() & (prev_ts.isNull() | (next_ts - ts < ts - prev_ts))
    source = F.when(next_is_closer, F.col("after")).otherwise(F.col("before"))
    return timeline.where(F.isnull("source")).select(
        "row_id",
        "objectid",
        "nome_ponto",
        source["project"].alias("suggested_projeto"),
        source["row_id"].alias("source_row_id"),
        F.abs(seconds_between(source["created_date"], ts)).alias("gap_seconds"),
    )


def _filled_names(points: DataFrame) -> DataFrame:
    return points.select(
        normalize_or_null("projeto"), normalize_or_null("nome_ponto")
    ).toDF(*KEY)


def _word_prefixes(text: Column) -> Column:
    """Return every prefix of `text` that ends just before a space."""
    spaces = F.regexp_extract_all(text, F.lit(" "), 0)
    tokens = F.split(text, " ")
    return F.transform(
        spaces, lambda _, index: F.array_join(F.slice(tokens, 1, index + 1), " ")
    )
