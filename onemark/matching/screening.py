"""Detect duplicate points at registration, while they can still be recorded as occupations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import age_sort_key
from onemark.functions.names import KEY, has_key, with_match_key, match_key
from onemark.history.edits import EDIT_ORDER, filter_valid_edits
from onemark.operators.joins import skew_join


def screen_new_points(edits: DataFrame, points: DataFrame) -> DataFrame:
    """Return each inserted point with a verdict and the target point to register it under.

    For `existing`, the target is the oldest registered point with the same match key. For `repeat`,
    it is the batch's first insert with that key. For `new` and `no_key`, it is the insert itself.
    """
    ids = F.struct("objectid", "globalid")
    inserts = (
        filter_valid_edits(edits)
        .where(F.col("op") == "insert")
        .select(*EDIT_ORDER, "objectid", "globalid", "projeto", "nome_ponto")
        .distinct()
        .withColumns(match_key())
    )
    first_inserts = inserts.groupBy(KEY).agg(
        F.min(F.struct(*EDIT_ORDER, ids.alias("ids"))).alias("first")
    )
    existing = (
        with_match_key(points)
        .groupBy(KEY)
        .agg(F.min_by(ids, age_sort_key()).alias("existing"))
    )
    verdict = (
        F.when(~has_key(), "no_key")
        .when(F.isnotnull("existing"), "existing")
        .when(F.col("edit_id") != F.col("first.edit_id"), "repeat")
        .otherwise("new")
    )
    target = F.coalesce("existing", "first.ids", ids)
    return skew_join(
        inserts, first_inserts.join(existing, KEY, "left"), KEY, "left"
    ).select(
        "edit_id",
        "objectid",
        "projeto",
        "nome_ponto",
        verdict.alias("verdict"),
        target["objectid"].alias("target_objectid"),
        target["globalid"].alias("target_globalid"),
    )
