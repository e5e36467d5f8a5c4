"""Pairwise features for deciding whether two point records refer to the same physical mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import extract_digits, normalize_or_null, loose, words
from onemark.operators.joins import skew_join

SIDES = ("left", "right")

_SITE_SIMILARITY = "array_size(array_intersect(l.site, r.site)) / array_size(array_union(l.site, r.site))"

# Symmetric comparisons of two profiles, l and r. A comparison with a missing value counts as 0,
# and separate indicator features flag which values were missing.
FEATURES = {
    "same_project": "l.project = r.project",
    "project_extended": (
        "l.project <> r.project"
        " AND (startswith(l.project, r.project) OR startswith(r.project, l.project))"
    ),
    "project_one_edit": "levenshtein(l.project, r.project, 1) = 1",
    "project_missing": "isnull(l.project) OR isnull(r.project)",
    "same_name": "l.name = r.name",
    "same_number": "l.number = r.number",
    "same_letters": "l.letters = r.letters",
    "name_one_edit": "levenshtein(l.name, r.name, 1) = 1",
    "name_one_longer": "levenshtein(l.name, r.name, 1) = 1 AND length(l.name) <> length(r.name)",
    "name_missing": "isnull(l.name) OR isnull(r.name)",
    "site_similarity": _SITE_SIMILARITY,
    # Near-duplicate text with a word or two changed, rather than two texts in the same style.
    "site_retyped": f"{_SITE_SIMILARITY} >= 0.7",
    "site_missing": "isnull(l.site) OR isnull(r.site)",
    "same_kind": "l.kind = r.kind",
    "kind_missing": "isnull(l.kind) OR isnull(r.kind)",
    "same_crew": "l.crew = r.crew",
    "same_login": "l.login = r.login",
    "same_globalid": "l.globalid = r.globalid",
    "log_days_apart": "log1p(abs(bigint(l.created - r.created)) / 86400)",
    "date_missing": "isnull(l.created) OR isnull(r.created)",
}


def build_profiles(points: DataFrame) -> DataFrame:
    """Add a `profile` struct of normalized comparison fields, with blanks converted to null."""
    profile = F.struct(
        normalize_or_null("projeto").alias("project"),
        F.nullif("loose_name", F.lit("")).alias("name"),
        extract_digits("loose_name").alias("number"),
        F.regexp_replace("loose_name", "[0-9]", "").alias("letters"),
        F.when(F.size("site_words") > 0, F.col("site_words")).alias("site"),
        normalize_or_null("tipo_ponto").alias("kind"),
        normalize_or_null("cadastrador").alias("crew"),
        F.col("created_user").alias("login"),
        F.col("created_date").cast("timestamp_ntz").alias("created"),
        "globalid",
    )
    site_words = F.transform(words("local_ponto"), lambda word: F.xxhash64(word))
    prepared = points.withColumns(
        {"loose_name": loose("nome_ponto"), "site_words": site_words}
    )
    return prepared.select(*points.columns, profile.alias("profile"))


def with_evidence(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profiles on each pair's left and right row ids, then apply `compare_profiles`."""
    for side, alias in zip(SIDES, ("l", "r")):
        side_profiles = profiles.select("row_id", "profile").toDF(
            f"{side}_row_id", alias
        )
        pairs = skew_join(pairs, side_profiles, f"{side}_row_id", "left")
    return compare_profiles(pairs)


def compare_profiles(pairs: DataFrame) -> DataFrame:
    """Replace the profiles `l` and `r` with an `evidence` array of their `FEATURES`.

    `known` is true if both profiles are non-null.
    """
    features = F.array(
        [F.expr(f"zeroifnull(double({expr}))") for expr in FEATURES.values()]
    )
    has_both_profiles = F.isnotnull("l") & F.isnotnull("r")
    return pairs.withColumns({"known": has_both_profiles, "evidence": features}).drop(
        "l", "r"
    )
