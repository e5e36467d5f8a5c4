"""Evaluate many alias rules on the same names with a segmented prefix scan instead of sequentially.

A name is *exclusive* to a rule (its `own` column) if nothing else can affect its points and none of
them can fail validation; the rule's other names are *shared*. Rules with the same shared names form
a *run* until another rule touches those names. Within a run, each rule inherits the previous rule's
survivor and adds its exclusive points. A rule that renames its survivor out of the shared names
ends a *segment*, and the next rule inherits nothing.

A segment therefore affects the tables like a single rule and is evaluated as one step. Once the
run's initial matches for its shared names are known, each rule's outcome follows from the running
minimum of the age sort key and the running sum of occupations within its segment.

A rule without shared names needs no sequential step. If many such rules rename their survivors to
the same name, those survivors are aggregated into one batch (`lot`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns
from onemark.operators.joins import skew_join
from onemark.operators.ordered import with_nearest, with_running_aggregates
from onemark.plans.policy import OK
from onemark.sources.workspace import materialize

COUNTS = ["rows", "holders", "children"]


def aggregate_totals(prefix: str = "") -> Column:
    """Aggregate `COUNTS` and `oldest` into one struct, or null if there is nothing to aggregate."""
    sums = [F.sum(f"{prefix}{column}").alias(column) for column in COUNTS]
    oldest = F.min(f"{prefix}oldest")
    return F.when(oldest.isNotNull(), F.struct(*sums, oldest.alias("oldest")))


def with_segments(rules: DataFrame) -> DataFrame:
    """Add each rule's `run` (the id of the run's first rule) and its `segment`.

    Each input rule has its sorted shared `keys`, its `own` totals and its canonical `key`.
    `places` lists anything else it touches by selecting points. A rule that renames its survivor
    out of its shared names also gets `next_lister`, the next rule that selects the new name.
    """
    rules = rules.withColumn("names", F.md5(F.to_json(F.struct("keys", "places"))))
    keeps_shared_key = F.array_contains("keys", F.col("key")).eqNullSafe(True)
    selections = rules.select("rule_id", "names", F.explode(F.concat("keys", "places")))
    renames = rules.where(~keeps_shared_key & F.col("awaited")).select(
        "rule_id", F.lit(""), "key"
    )
    accesses = selections.union(renames).toDF("rule_id", "names", "place")
    is_selection = F.col("names") != ""
    lookup_columns = {
        "toucher": F.col("names"),
        "lister": F.when(is_selection, F.col("rule_id")),
    }
    dependencies = with_nearest(
        accesses, ["place"], F.col("rule_id"), lookup_columns
    ).groupBy("rule_id")
    dependencies = dependencies.agg(
        F.every(F.when(is_selection, F.equal_null("toucher_before", "names"))).alias(
            "follows"
        ),
        F.max(F.when(~is_selection, F.col("lister_after"))).alias("next_lister"),
    )
    rules = materialize(
        rules.join(dependencies, "rule_id", "left").fillna(False, "follows"), "rules"
    )

    boundaries = {"head": ~F.col("follows"), "exit": ~keeps_shared_key}
    boundaries = {
        name: F.when(condition, F.col("rule_id"))
        for name, condition in boundaries.items()
    }
    run_id = F.coalesce(boundaries["head"], "head_before").alias("run")
    previous_exit = F.when(F.col("exit_before") >= run_id, F.col("exit_before")).alias(
        "after_exit"
    )
    annotated_rules = with_nearest(rules, ["names"], F.col("rule_id"), boundaries)
    return annotated_rules.select(
        *rules.columns, run_id, F.struct(run_id, previous_exit).alias("segment")
    )


def segments_to_steps(rules: DataFrame) -> DataFrame:
    """Collapse each segment into one rule with its last `rule_id`, canonical `key` and `own` totals.

    A segment with shared names is evaluated sequentially (`stepped`) if it starts its run or passes
    a survivor to a later rule. The others match nothing under those names or fail like the first,
    and affect no other rule.
    """
    last_rule = F.max_by(
        F.struct("rule_id", "keys", "key", "next_lister"), "rule_id"
    ).alias("last")
    segments = rules.groupBy("component", "run", "segment").agg(
        last_rule, aggregate_totals("own.").alias("own")
    )
    has_shared_keys = F.size("keys") > 0
    forwards_survivor = F.isnotnull("own") & F.isnotnull("next_lister")
    is_source_only = ~has_shared_keys & forwards_survivor
    batch_key = F.when(
        is_source_only, F.concat_ws(" ", F.lit("for"), "next_lister", "key")
    )
    batch_key = batch_key.otherwise(F.concat_ws(" ", F.lit("of"), "rule_id"))
    retains_survivor = F.array_contains("keys", F.col("key")).eqNullSafe(
        True
    ) & F.isnotnull("own")
    step_columns = {
        "own": F.col("own")
        .withField("childless", F.lit(0))
        .withField("lot", batch_key),
        "stepped": has_shared_keys
        & (F.isnull("segment.after_exit") | forwards_survivor | retains_survivor),
        "feeds": is_source_only,
    }
    return segments.select("*", "last.*").drop("last").withColumns(step_columns)


def incoming_survivors(steps: DataFrame) -> DataFrame:
    """Aggregate the survivors renamed to a key before the next rule that selects it.

    Each batch takes the id of its last contributing rule.
    """
    survivor = F.col("own.oldest").withField("children", F.col("own.children"))
    totals = {
        "rule_id": F.max("rule_id"),
        "rows": F.count("*"),
        "holders": F.count("*"),
        "children": F.sum("own.children"),
        "childless": F.lit(0),
        "oldest": F.min(survivor),
    }
    return (
        steps.where("feeds")
        .groupBy("component", "key", "own.lot")
        .agg(*alias_columns(totals))
    )


def scan_rule_outcomes(rules: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute rule outcomes from each evaluated run's initial matches (`found`) and error (`refusal`).

    A run that fails validation changes nothing, so all its rules see the same shared points.
    """
    running_aggs = {
        "children": (F.sum, F.col("own.children")),
        "oldest": (F.min, F.col("own.oldest")),
    }
    rules = rules.select("rule_id", "run", "segment", "own")
    rules = with_running_aggregates(rules, ["segment"], F.col("rule_id"), running_aggs)
    run_failed = F.isnotnull("refusal")

    initial_totals = F.when(F.isnull("segment.after_exit"), F.col("found"))
    child_count = _null_safe_sum([initial_totals["children"], F.col("children_before")])
    survivor = F.least(initial_totals["oldest"], "oldest_before").withField(
        "children", child_count
    )
    row_count = F.isnotnull(survivor).cast("long")
    carried_totals = F.struct(
        *alias_columns(
            dict(
                zip([*COUNTS, "oldest"], [row_count, row_count, child_count, survivor])
            )
        )
    )
    uses_initial_state = run_failed | (F.col("rule_id") == F.col("run"))
    selections = (
        skew_join(rules, runs, "run", "left")
        .withColumn(
            "shared",
            F.when(uses_initial_state, F.col("found")).otherwise(carried_totals),
        )
        .withColumns(
            {
                c: _null_safe_sum([F.col(f"shared.{c}"), F.col(f"own.{c}")])
                for c in COUNTS
            }
        )
        .withColumn("oldest", F.least("shared.oldest", "own.oldest"))
    )
    passed = ~run_failed & (F.col("rows") > 0)
    outcome_columns = {
        "status": F.coalesce("refusal", F.when(passed, OK).otherwise("no_match")),
        "members": F.col("rows"),
        "survivor_row_id": F.col("oldest.row_id"),
        "survivor_globalid": F.col("oldest.globalid"),
        "rows_deleted": F.when(passed, F.col("holders") - 1).otherwise(0),
        "children_moved": F.when(
            passed, F.col("children") - F.col("oldest.children")
        ).otherwise(0),
    }
    return selections.select("rule_id", *alias_columns(outcome_columns))


def _null_safe_sum(counts: Sequence[Column]) -> Column:
    return sum(map(F.zeroifnull, counts))
