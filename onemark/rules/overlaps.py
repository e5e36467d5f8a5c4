"""Detect rules that select the same points, which makes their outcome order-dependent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import min_age_sort_key
from onemark.functions.sets import set_fingerprint
from onemark.operators.graph import connected_components, star_edges, with_component
from onemark.operators.joins import shuffle_partitions, skew_join, stack
from onemark.plans.plan import claim_key
from onemark.plans.selection import Selection
from onemark.sources.workspace import materialize

_RULE = ["kind", "rule_id"]
_CANONICAL = ["canonical_project", "canonical_point"]
_TILE_RULES = 256


def rule_overlaps(**selections: Selection) -> DataFrame:
    """Return each pair of rules that share a claim key. Keyword names give the rule kinds.

    Claims shared by the same rules are pre-aggregated, so two rules that overlap on a million
    points are paired only once. Only pairs that appear in the result are generated, but n rules
    sharing a claim still produce n * (n - 1) / 2; use `rule_components` for a linear-size summary.
    """
    members = stack(
        s.members.withColumn("kind", F.lit(kind)) for kind, s in selections.items()
    )
    rules = stack(
        s.rules.withColumn("kind", F.lit(kind)) for kind, s in selections.items()
    )
    claims = members.select(claim_key().alias("claim"), *_RULE).distinct()
    claims = materialize(claims, "claims")
    # Each set of rules with shared claims is identified by its minimum claim key (`circle`).
    rule_sets = (
        claims.groupBy("claim")
        .agg(
            F.count("*").alias("size"),
            set_fingerprint(F.concat_ws(" ", *_RULE)).alias("rules"),
        )
        .where(F.col("size") > 1)
        .groupBy("rules", "size")
        .agg(F.min("claim").alias("claim"), F.count("*").alias("claims"))
    )
    rule = F.struct(*_RULE, F.array(_CANONICAL).alias("names")).alias("rule")
    set_members = skew_join(skew_join(claims, rule_sets, "claim"), rules, _RULE)
    set_members = set_members.select(
        F.col("claim").alias("circle"), "size", "claims", rule
    )
    return (
        _pair_overlapping_rules(materialize(set_members, "claimants"))
        .groupBy(
            F.col("rule.kind").alias("left_kind"),
            F.col("rule.rule_id").alias("left_rule_id"),
            F.col("other.kind").alias("right_kind"),
            F.col("other.rule_id").alias("right_rule_id"),
        )
        .agg(
            F.sum("claims").alias("shared_claims"),
            F.bool_and(F.col("rule.names") == F.col("other.names")).alias(
                "same_canonical"
            ),
        )
    )


def rule_components(selection: Selection) -> DataFrame:
    """Return each rule with its connected component of overlapping rules, treated as one repair."""
    members = materialize(selection.members, "members")
    components = connected_components(star_edges(members, "rule_id", claim_key()))
    rules = with_component(selection.rules, "rule_id", components)
    canonical_names = F.struct(_CANONICAL)
    rule_stats = rules.groupBy("component").agg(
        F.min("rule_id").alias("component_id"),
        F.count("*").alias("rules"),
        (F.min(canonical_names) != F.max(canonical_names)).alias("canonical_conflict"),
    )
    point_stats = (
        with_component(members, "rule_id", components)
        .groupBy("component")
        .agg(
            F.count_distinct("row_id").alias("points"),
            min_age_sort_key().alias("survivor"),
        )
    )
    return skew_join(
        rules, rule_stats.join(point_stats, "component", "left"), "component"
    ).select(
        "rule_id",
        "component_id",
        "rules",
        F.zeroifnull("points").alias("points"),
        F.col("survivor.row_id").alias("survivor_row_id"),
        "canonical_conflict",
    )


def _pair_overlapping_rules(set_members: DataFrame) -> DataFrame:
    """Pair each `rule` with every later `other` in its set, tiling the self-join to avoid skew."""
    num_salts = F.ceil(F.col("size") / _TILE_RULES)
    salt = F.pmod(F.xxhash64("rule"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    join_keys = ["circle", "tile_row", "tile_column"]
    left = set_members.withColumns({"tile_row": salt, "tile_column": all_salts})
    right = set_members.select("circle", all_salts, salt, "rule")
    return (
        left.repartition(shuffle_partitions(left), *join_keys)
        .join(right.toDF(*join_keys, "other").hint("merge"), join_keys)
        .where(F.col("rule") < F.col("other"))
    )
