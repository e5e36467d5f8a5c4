"""Apply alias rules in batched commits so that an interrupted run can be resumed.

Each batch covers a range of survivor ids. Loser ids can fall anywhere, so in any given layout each
batch would touch most files. The commit that stores the plan therefore rewrites those files once,
moving each batch's rows into a dedicated partition. A batch then reads and rewrites only that
partition, and the occupations that it writes cover a single range of parent ids.
"""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import RepairError
from onemark.functions.sets import set_fingerprint
from onemark.operators.joins import select_as, count_by, skew_join
from onemark.operators.ordered import rank_rows
from onemark.operators.parallel import run_concurrently
from onemark.plans.changes import Changes, changes_from_plan
from onemark.repair.commit import write_changes
from onemark.repair.merge import plan_alias_rules
from onemark.schemas import TABLES
from onemark.sources.layout import PARTITION_COLUMN
from onemark.sources.patches import find_rows
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot
from onemark.sources.stored import StoredTable

DEFAULT_JOB = "batched"


def merge_in_batches(
    register: Register,
    rules: DataFrame,
    batches: int,
    *,
    max_commits: int | None = None,
    job: str = DEFAULT_JOB,
    at: datetime | None = None,
) -> Register:
    """Apply the rules in `batches` commits, stopping early after `max_commits` of them.

    The first call validates all rules against the unchanged tables and stores their changes under
    the name `job`. Later calls with the same name and rules resume from the saved progress, even in
    a new output based on this one. Passing different rules restarts the job if it has finished, and
    raises `RepairError` otherwise.

    Each commit includes points, occupations and the rule log, so no rule is applied twice. With
    `at`, batches are committed as row versions starting at that timestamp, one microsecond apart.
    """
    fingerprint = _fingerprint_rules(rules)
    progress = register.recall(job)
    if not progress or progress.get("rules") != fingerprint:
        if progress and progress["finished"] < progress["batches"]:
            raise RepairError(
                f"job {job} stopped part-way with other rules; name a new job"
            )
        register = _store_plan(register, rules, job, batches, fingerprint)
    progress = register.recall(job)
    pending_batches = range(progress["finished"], progress["batches"])
    if pending_batches and progress["revision"] != register.revision:
        raise RepairError(
            f"the register has changed since job {job} stopped; plan a new job"
        )

    for batch in pending_batches[:max_commits]:
        moves, edits, expected = (
            register.table(f"{job}_{suffix}").where(F.col("batch") == batch)
            for suffix in ("moves", "edits", "expected")
        )
        draft = register.draft()
        valid_from = at and at + timedelta(microseconds=batch)
        changes = Changes(moves, edits, expected)
        write_batch = partial(
            write_changes, register, draft, changes, valid_from, shelf=str(batch)
        )
        log_entries = expected.withColumn("snapshot", F.lit(draft.number))
        run_concurrently(
            register.spark,
            [write_batch, partial(register.extend, draft, f"{job}_log", log_entries)],
        )
        progress = {
            **progress,
            "finished": batch + 1,
            "revision": register.at(draft).revision,
        }
        register = register.at(draft.publish(**{job: progress}))
    return register


def finished_rules(register: Register, job: str = DEFAULT_JOB) -> DataFrame:
    """Return each rule in a job's log, with its survivor's current occupation and point counts."""
    rule_totals = (
        register.table(f"{job}_log")
        .groupBy("rule_id", "survivor_globalid")
        .agg(
            F.count("*").alias("times_applied"),
            F.sum("children_moved").alias("children_moved"),
        )
    )
    ids_by_metric = {
        "occupations_after": select_as(
            register.occupations, "parentglobalid", "survivor_globalid"
        ),
        "points_after": select_as(register.points, "globalid", "survivor_globalid"),
    }
    result = rule_totals
    for metric, ids in ids_by_metric.items():
        result = result.join(
            count_by(ids, "survivor_globalid", metric), "survivor_globalid", "left"
        )
    return result.select(*rule_totals.columns, *ids_by_metric).fillna(
        0, list(ids_by_metric)
    )


def _fingerprint_rules(rules: DataFrame) -> str:
    return rules.agg(
        set_fingerprint(F.md5(F.to_json(F.struct(*TABLES["alias_rules"]))))
    ).first()[0]


def _store_plan(
    register: Register, rules: DataFrame, job: str, batches: int, fingerprint: str
) -> Register:
    if batches < 1:
        raise RepairError("there must be at least one batch")
    draft = register.draft()
    plan = plan_alias_rules(register, rules)
    changes = changes_from_plan(
        replace(plan, groups=draft.write("report", plan.groups))
    )
    ranked = rank_rows(changes.expected, [], F.col("survivor_globalid"))
    batch = F.expr(f"(position - 1) * {batches} div group_size").alias("batch")
    expected = ranked.select(*changes.expected.columns, batch)
    expected = draft.write(f"{job}_expected", expected, ["batch"])
    rule_batches = expected.select("rule_id", "batch")

    roles, tasks = register.roles, []
    for suffix, changes_df, change_key, table, table_key in [
        ("moves", changes.moves, "parentglobalid", roles.child_table, roles.link),
        ("edits", changes.edits, "row_id", roles.parent_table, roles.row),
    ]:
        batched_df = skew_join(changes_df, rule_batches, "rule_id")
        key_partitions = batched_df.select(
            change_key, F.col("batch").cast("string")
        ).toDF(table_key, PARTITION_COLUMN)
        tasks.append(partial(draft.write, f"{job}_{suffix}", batched_df, ["batch"]))
        tasks.append(partial(_move_to_shelves, register, draft, table, key_partitions))
    run_concurrently(register.spark, tasks)
    log_schema = expected.withColumn("snapshot", F.lit(draft.number)).schema
    draft.adopt(f"{job}_log", StoredTable(register.spark, log_schema))
    progress = {
        "batches": batches,
        "finished": 0,
        "revision": register.at(draft).revision,
    }
    return register.at(draft.publish(**{job: {**progress, "rules": fingerprint}}))


def _move_to_shelves(
    register: Register, draft: DraftSnapshot, table: str, shelves: DataFrame
) -> None:
    """Move each key's current rows, unchanged, to the partition given by its `PARTITION_COLUMN`."""
    keys = shelves.drop(PARTITION_COLUMN)
    # Look up the rows in a separate draft so they are not recorded as a repair's before-image.
    patch = replace(find_rows(register, register.draft(), table, keys), draft=draft)
    if (
        patch.count
        and patch.replace(skew_join(patch.rows, shelves, keys.columns)).gained
    ):
        raise RepairError(f"setting rows of {table} aside changed their number")
