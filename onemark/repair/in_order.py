"""Apply alias rules sequentially, so that each rule sees the results of the earlier ones.

One job per rule would not scale, and most rules are independent anyway. Independent rules are
planned as a regular batch. For the rest, points are aggregated per listed name, and the rules are
split into connected components that share no name or ID. Rules on the same names are resolved by
the parallel prefix scan in `runs`. The remaining dependency chains are evaluated sequentially, in
one task per component. The net effect of all rules is then written in a single commit.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onemark.functions.age import min_age_sort_key
from onemark.functions.names import serialize_key, with_match_key, match_key
from onemark.functions.sets import set_fingerprint
from onemark.operators.graph import connected_components, star_edges
from onemark.operators.joins import (
    select_as,
    count_by,
    semi_join,
    anti_join,
    skew_join,
    stack,
)
from onemark.operators.parallel import run_concurrently
from onemark.plans.changes import Changes, get_merged_ids, build_purge_changes
from onemark.plans.plan import RepairPlan, count_reparented_children
from onemark.plans.selection import alias_pairs
from onemark.repair import runs, sequence
from onemark.repair.commit import commit_changes
from onemark.repair.merge import plan_alias_rules
from onemark.schemas import RULE
from onemark.sources.register import Register
from onemark.sources.workspace import materialize

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sequence)


@dataclass(frozen=True)
class OrderedRepair:
    """The outcome of each rule when applied in order, and the currently published register."""

    report: DataFrame
    register: Register


class _Resolution(NamedTuple):
    """Per-rule `outcomes`, and `fates`, which maps each merged `lot` to the last rule to merge it."""

    outcomes: DataFrame
    fates: DataFrame


def merge_rules_in_order(
    register: Register,
    rules: DataFrame,
    *,
    commit: bool = False,
    at: datetime | None = None,
) -> OrderedRepair:
    """Apply alias rules by ascending `rule_id`, using that order to resolve overlaps."""
    rule_keys = (
        alias_pairs(rules).select("rule_id", serialize_key().alias("key")).dropna()
    )
    id_stats = materialize(_id_stats_by_key(register, rule_keys), "stock")
    canonical = materialize(_canonical_keys(rules, rule_keys), "canonical")
    components = connected_components(
        _rule_dependency_edges(rule_keys, canonical, id_stats)
    )
    components = components.toDF("rule_id", "component")
    independent_rules = rules.join(components, "rule_id", "left_anti")
    plan, resolution = run_concurrently(
        register.spark,
        [
            lambda: plan_alias_rules(register, independent_rules).settled(),
            lambda: _resolve_rules(
                canonical.join(components, "rule_id"), rule_keys, id_stats
            ),
        ],
    )

    draft = register.draft()
    outcomes = resolution.outcomes
    report = draft.write("report", outcomes.union(plan.groups.select(outcomes.columns)))
    if commit:
        report_with_names = report.join(rules.select(*RULE), "rule_id")
        changes = _net_changes(plan, id_stats, resolution.fates, report_with_names)
        register = commit_changes(register, draft, changes, at)
    return OrderedRepair(report, register)


def _canonical_keys(rules: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Return the `key` each rule assigns to its survivor, flagged `awaited` if a later rule lists it."""
    keys = rules.withColumns(match_key("canonical_project", "canonical_point"))
    last_rules = rule_keys.groupBy("key").agg(F.max("rule_id").alias("last_lister"))
    joined = skew_join(
        keys.select("rule_id", serialize_key().alias("key")), last_rules, "key", "left"
    )
    return joined.withColumn(
        "awaited", (F.col("rule_id") < F.col("last_lister")).eqNullSafe(True)
    )


def _id_stats_by_key(register: Register, rule_keys: DataFrame) -> DataFrame:
    """Return one row per listed key and matching ID, with the ID's `lot` and table-wide counts.

    `lot` fingerprints the set of listed keys an ID appears under; it is `tied` if there are several.
    """
    first_rules = rule_keys.groupBy("key").agg(F.min("rule_id").alias("first_rule"))
    matched = (
        skew_join(
            with_match_key(register.points).withColumn("key", serialize_key()),
            first_rules,
            "key",
        )
        .groupBy("key", "first_rule", "globalid")
        .agg(F.count("*").alias("rows"), min_age_sort_key().alias("oldest"))
    )
    matched = materialize(
        matched.select("key", "first_rule", "globalid", "rows", "oldest.*"), "held"
    )
    parent_ids = select_as(register.occupations, "parentglobalid", "globalid")
    id_stats = (
        matched.groupBy("globalid")
        .agg(set_fingerprint("key").alias("lot"), (F.count("*") > 1).alias("tied"))
        .join(count_by(register.points, "globalid", "holders"), "globalid")
        .join(count_by(parent_ids, "globalid", "children"), "globalid", "left")
    )
    null_defaults = {"holders": 0, "children": 0, "tied": False}
    return skew_join(matched, id_stats, "globalid", "left").fillna(null_defaults)


def _rule_dependency_edges(
    rule_keys: DataFrame, canonical: DataFrame, id_stats: DataFrame
) -> DataFrame:
    """Build the edges between rules that can affect each other.

    Rules are connected if they list the same name that a point has or may be given, if they select
    the same ID, or if one gives its survivor a name that a later one lists.
    """
    active_rule_keys = semi_join(
        rule_keys, id_stats.select("key").union(canonical.select("key"))
    )
    return (
        star_edges(active_rule_keys, "rule_id", "key")
        .union(star_edges(id_stats, "first_rule", "globalid"))
        .union(canonical.where("awaited").select("rule_id", "last_lister"))
    )


def _resolve_rules(
    rules: DataFrame, rule_keys: DataFrame, id_stats: DataFrame, owning: bool = True
) -> _Resolution:
    """Resolve dependent rules, given as `_canonical_keys` rows with a `component` column.

    The prefix scan cannot determine which rules in a run pass if that depends on whether their own
    points are older than a childless one. Such components are resolved again with `owning=False`,
    which treats every key as shared.
    """
    lots = id_stats.groupBy("first_rule", "key", "lot", "tied").agg(
        *[F.sum(total).alias(total) for total in runs.COUNTS],
        F.count_if(F.col("children") == 0).alias("childless"),
        min_age_sort_key("globalid", "children").alias("oldest"),
    )
    components = rules.select("rule_id", "component").toDF("first_rule", "component")
    lots = skew_join(lots, components, "first_rule")
    keys = materialize(_active_keys(rules, rule_keys, lots, owning), "keys")
    lots = materialize(skew_join(lots, keys.select("key", "owned"), "key"), "lots")
    owned_lots = lots.where("owned").withColumnRenamed("first_rule", "rule_id")

    shared_keys = skew_join(rule_keys, keys.where("NOT owned"), "key")
    segment_inputs = materialize(
        _build_segment_inputs(rules, shared_keys, owned_lots), "requests"
    )
    segmented = materialize(runs.with_segments(segment_inputs), "segments")
    steps = materialize(runs.segments_to_steps(segmented), "steps")
    shared_lots = stack([lots.where("NOT owned"), runs.incoming_survivors(steps)])
    step_results = materialize(
        _step_through(shared_lots, steps.where("stepped")), "stepped"
    )

    first_steps = step_results.where(F.isnull("lot") & F.isnull("segment.after_exit"))
    outcomes = runs.scan_rule_outcomes(
        segmented, first_steps.select("run", "found", "refusal")
    )
    assignments = step_results.where(F.isnotnull("lot")).select("lot", "rule_id")
    passed_steps = anti_join(steps, first_steps.dropna(subset="refusal").select("run"))
    assignments = assignments.union(
        _resolve_owned_lots(owned_lots, segmented, passed_steps, assignments)
    )

    unresolved = semi_join(
        first_steps.where("divided"), segmented.where("follows").select("run")
    )
    if unresolved.isEmpty():
        return _Resolution(outcomes, assignments)
    retry_rules = semi_join(rules, unresolved.select("component"))
    pairs = zip(
        (outcomes, assignments),
        _resolve_rules(retry_rules, rule_keys, id_stats, owning=False),
    )
    return _Resolution(
        *[
            anti_join(old, retry_rules.select("rule_id")).union(new)
            for old, new in pairs
        ]
    )


def _active_keys(
    rules: DataFrame, rule_keys: DataFrame, lots: DataFrame, owning: bool
) -> DataFrame:
    """Return each listed `key` that has or may receive a point, with its `tied` and `owned` flags."""
    is_eligible = F.isnotnull("lot") & ~F.col("tied") & (F.col("childless") == 0)
    awaited_keys = rules.where("awaited").select("key", F.lit(False), F.lit(False))
    key_flags = (
        lots.select("key", "tied", is_eligible.alias("sound"))
        .union(awaited_keys)
        .groupBy("key")
    )
    key_flags = key_flags.agg(
        F.bool_or("tied").alias("tied"), F.every("sound").alias("sound")
    )
    is_owned = F.lit(owning) & F.col("sound") & (F.col("listers") == 1)
    return key_flags.join(count_by(rule_keys, "key", "listers"), "key").withColumn(
        "owned", is_owned
    )


def _build_segment_inputs(
    rules: DataFrame, shared_keys: DataFrame, owned_lots: DataFrame
) -> DataFrame:
    """Prepare the rules as input for `runs.with_segments`.

    Purging an ID under one key can affect another, so a component's tied keys share one `places` entry.
    """
    keys = F.sort_array(F.collect_list("key")).alias("keys")
    key_lists = shared_keys.groupBy("rule_id").agg(
        keys, F.bool_or("tied").alias("tied")
    )
    totals = owned_lots.groupBy("rule_id").agg(runs.aggregate_totals().alias("own"))
    tied_places = F.when(F.col("tied"), F.array(F.col("component").cast("string")))
    filled = {
        "keys": F.ifnull("keys", F.array()),
        "places": F.ifnull(tied_places, F.array()),
    }
    return (
        rules.join(key_lists, "rule_id", "left")
        .join(totals, "rule_id", "left")
        .withColumns(filled)
    )


def _step_through(lots: DataFrame, steps: DataFrame) -> DataFrame:
    segment_field, found_field = steps.select(
        "segment", F.col("own").dropFields("lot", "childless")
    ).dtypes
    schema = StructType.fromDDL(
        f"component long, run long, segment {segment_field[1]}, rule_id long, found {found_field[1]}, "
        "refusal string, divided boolean, lot string"
    )
    return (
        stack([lots, steps])
        .repartition("component")
        .sortWithinPartitions("component", F.asc_nulls_first("rule_id"))
        .mapInArrow(partial(sequence.settle, schema=to_arrow_schema(schema)), schema)
    )


def _resolve_owned_lots(
    owned_lots: DataFrame,
    segmented: DataFrame,
    passed_steps: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Map each owned lot to its segment's last rule, or to the last rule to merge that rule's survivor."""
    steps = passed_steps.withColumnRenamed("rule_id", "step").withColumn(
        "lot", F.col("own.lot")
    )
    final_rule_id = F.coalesce("rule_id", "step").alias("end")
    final_rules = skew_join(steps, assignments, "lot", "left").select(
        "segment", final_rule_id
    )
    lots = skew_join(
        owned_lots.select("lot", "rule_id"),
        segmented.select("rule_id", "segment"),
        "rule_id",
    )
    return skew_join(lots, final_rules, "segment").select("lot", "end")


def _net_changes(
    independent_plan: RepairPlan,
    id_stats: DataFrame,
    assignments: DataFrame,
    outcomes: DataFrame,
) -> Changes:
    """Build the changes that merge each ID directly into its final survivor after all rules."""
    ids = id_stats.select("globalid", "lot", "holders", "children").distinct()
    merged = skew_join(ids, skew_join(assignments, outcomes, "rule_id"), "lot")
    merged = materialize(stack([merged, get_merged_ids(independent_plan)]), "merged")
    dependent_merges = merged.dropna(subset="lot")
    expected = dependent_merges.groupBy("survivor_globalid").agg(
        F.sum("children").alias("occupations"),
        count_reparented_children().alias("children_gained"),
        (F.sum("holders") - 1).alias("rows_deleted"),
    )
    expected = expected.union(independent_plan.applied.select(expected.columns))
    return build_purge_changes(independent_plan.points, merged, expected)
