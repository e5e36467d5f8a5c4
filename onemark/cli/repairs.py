"""Commands that repair the register."""

from argparse import Namespace
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onemark.cli.common import (
    add_key_value_option,
    add_command,
    print_publish_status,
    open_register,
)
from onemark.errors import OnemarkError
from onemark.history.merges import reattach_orphans
from onemark.matching.learned import PROPOSED_CLUSTERS
from onemark.plans.notices import notice_entries
from onemark.repair import merge, reviewed
from onemark.repair.in_order import merge_rules_in_order
from onemark.repair.incremental import merge_since_last_run
from onemark.repair.merge import OnError, Repair
from onemark.repair.resumable import DEFAULT_JOB, merge_in_batches
from onemark.repair.undo import undo_last_repair
from onemark.roles import Roles
from onemark.schemas import TABLES, check_schema
from onemark.sources.compaction import compact_register
from onemark.sources.register import Register


def add_commands(commands: Any) -> None:
    """Add this module's commands to the parser."""
    exact = add_command(commands, _merge_exact)
    aliases = add_command(commands, _merge_aliases)
    patterns = add_command(commands, _merge_patterns)
    merge_all = add_command(commands, _merge_all)
    incremental = add_command(commands, _merge_incremental)
    by_rules = add_command(commands, _merge_rules)
    in_order = add_command(commands, _merge_in_order)
    clusters = add_command(commands, _merge_clusters)
    batched = add_command(commands, _commit_in_batches)
    add_command(commands, _store_plan)
    commit_plan = add_command(commands, _commit_plan)
    reattach = add_command(commands, _reattach_orphans)
    add_command(commands, _undo)
    add_command(commands, _compact)

    single_point_parsers = (exact, aliases, patterns)
    dry_run_parsers = (
        *single_point_parsers,
        merge_all,
        incremental,
        by_rules,
        in_order,
        clusters,
        reattach,
    )
    for parser in dry_run_parsers:
        parser.add_argument(
            "--commit", action="store_true", help="publish the repaired tables"
        )
    for parser in (*dry_run_parsers, batched, commit_plan):
        parser.add_argument(
            "--keep-history",
            dest="at",
            type=datetime.fromisoformat,
            nargs="?",
            const=datetime.now(),
            help="erase nothing: commit as versions that begin at this time, or now",
        )
    commit_plan.add_argument(
        "--plan", required=True, help="the path that store-plan printed"
    )
    for parser in single_point_parsers:
        parser.add_argument("--project", required=True, help="the right project name")
        parser.add_argument("--point", required=True, help="the right point name")
    for flag in ("--projects", "--points"):
        aliases.add_argument(flag, required=True, help="spellings, separated by commas")
        patterns.add_argument(
            flag, required=True, nargs="+", help="patterns with %% and _"
        )
    for parser in (by_rules, in_order, batched):
        parser.add_argument(
            "--rules", help="a Parquet table of rules, if not the input's own"
        )
    by_rules.add_argument("kind", choices=["alias", "pattern"])
    clusters.add_argument(
        "--clusters", help="a Parquet table of clusters, if not the proposed"
    )
    merge_all.add_argument("--on-error", choices=list(OnError), default=OnError.SKIP)
    by_rules.add_argument(
        "--on-error", choices=[OnError.SKIP, OnError.RAISE], default=OnError.SKIP
    )
    add_key_value_option(
        merge_all, "--role", "a table or column role; leave VALUE empty for none"
    )
    timestamp_options = {"type": datetime.fromisoformat, "default": datetime.now()}
    incremental.add_argument(
        "--started", **timestamp_options, help="up to when the input is complete"
    )
    batched.add_argument("--batches", type=int, required=True)
    batched.add_argument(
        "--job", default=DEFAULT_JOB, help="give the same name to resume"
    )


def _merge_exact(spark: SparkSession, args: Namespace) -> None:
    """Merge the duplicates of a single point."""
    merge_args = args.project, args.point
    _report_single_repair(
        merge.merge_exact(
            open_register(spark, args), *merge_args, **_commit_options(args)
        ),
        args,
    )


def _merge_aliases(spark: SparkSession, args: Namespace) -> None:
    """Merge points matching the listed aliases into a single point."""
    merge_args = args.projects, args.points, args.project, args.point
    _report_single_repair(
        merge.merge_aliases(
            open_register(spark, args), *merge_args, **_commit_options(args)
        ),
        args,
    )


def _merge_patterns(spark: SparkSession, args: Namespace) -> None:
    """Merge points matching the given patterns into a single point."""
    merge_args = args.projects, args.points, args.project, args.point
    _report_single_repair(
        merge.merge_patterns(
            open_register(spark, args), *merge_args, **_commit_options(args)
        ),
        args,
    )


def _merge_all(spark: SparkSession, args: Namespace) -> None:
    """Merge every duplicate group."""
    known_roles = [field.name for field in fields(Roles)]
    if unknown_roles := [name for name, _ in args.role if name not in known_roles]:
        raise OnemarkError(
            f"there is no role {unknown_roles[0]}; the roles are {known_roles}"
        )
    roles = Roles(**{name: value or None for name, value in args.role})
    register = Register.open(spark, args.input, args.output, roles)
    _report_bulk_repair(
        merge.merge_all(register, **_commit_options(args), on_error=args.on_error)
    )


def _merge_incremental(spark: SparkSession, args: Namespace) -> None:
    """Merge the duplicate groups that changed since the last run."""
    _report_bulk_repair(
        merge_since_last_run(
            open_register(spark, args), args.started, **_commit_options(args)
        )
    )


def _merge_rules(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of alias or pattern rules all at once."""
    register = open_register(spark, args)
    merge_fn = (
        merge.merge_by_alias_rules
        if args.kind == "alias"
        else merge.merge_by_pattern_rules
    )
    rules = _rules(register, args.rules, args.kind)
    _report_bulk_repair(
        merge_fn(register, rules, **_commit_options(args), on_error=args.on_error)
    )


def _merge_in_order(spark: SparkSession, args: Namespace) -> None:
    """Apply alias rules sequentially, resolving overlaps by rule order."""
    register = open_register(spark, args)
    repair = merge_rules_in_order(
        register, _rules(register, args.rules), **_commit_options(args)
    )
    _show_totals(repair.report)
    print_publish_status(register.snapshot, repair.register.snapshot)


def _merge_clusters(spark: SparkSession, args: Namespace) -> None:
    """Merge each cluster of points as one duplicate group."""
    register = open_register(spark, args)
    path = args.clusters
    clusters = spark.read.parquet(path) if path else register.table(PROPOSED_CLUSTERS)
    _report_bulk_repair(
        merge.merge_clusters(register, clusters, **_commit_options(args))
    )


def _commit_in_batches(spark: SparkSession, args: Namespace) -> None:
    """Apply alias rules in batched commits. Rerun to resume."""
    register = open_register(spark, args)
    rules = _rules(register, args.rules)
    result = merge_in_batches(register, rules, args.batches, job=args.job, at=args.at)
    print_publish_status(register.snapshot, result.snapshot)


def _store_plan(spark: SparkSession, args: Namespace) -> None:
    """Store the merge-all plan for review without modifying any table."""
    print(f"The plan is in {reviewed.store_plan(open_register(spark, args))}")


def _commit_plan(spark: SparkSession, args: Namespace) -> None:
    """Commit the groups of a stored plan that are still valid, and report the rest."""
    repair = reviewed.commit_plan(open_register(spark, args), args.plan, args.at)
    reviewed.plan_outcomes(repair, args.plan).groupBy("outcome").count().show()
    _report_bulk_repair(repair)


def _reattach_orphans(spark: SparkSession, args: Namespace) -> None:
    """Reattach occupations orphaned by an earlier merge."""
    register = open_register(spark, args)
    result = reattach_orphans(register, **_commit_options(args))
    result.orphans.groupBy("status").count().show()
    result.unresolved.show(truncate=False)
    print_publish_status(register.snapshot, result.register.snapshot)


def _undo(spark: SparkSession, args: Namespace) -> None:
    """Roll back the last repair, unless points or occupations have changed since."""
    register = open_register(spark, args)
    print_publish_status(register.snapshot, undo_last_repair(register).snapshot)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files by rewriting the register, clustered by name and foreign key."""
    register = open_register(spark, args)
    print_publish_status(register.snapshot, compact_register(register).snapshot)


def _commit_options(args: Namespace) -> dict[str, Any]:
    return {"commit": args.commit, "at": args.at}


def _rules(register: Register, path: str | None, kind: str = "alias") -> DataFrame:
    if path is None:
        return register.table(f"{kind}_rules")
    return check_schema(
        register.spark.read.parquet(path), TABLES[f"{kind}_rules"], path
    )


def _report_single_repair(repair: Repair, args: Namespace) -> None:
    """Show the preview, report, removed duplicates and post-merge check, and write them in full."""
    views = {
        "preview": repair.preview(),
        "losers": notice_entries(repair.plan).orderBy("position"),
        "after_check": repair.after_check(args.project, args.point),
    }
    for name, df in views.items():
        df.write.parquet(f"{repair.folder}/{name}")
        print(f"{name}:")
        df.drop("rule_id").show(truncate=False)
    merge.raise_on_failure(repair.plan, repair.folder)
    notice = repair.notices().drop("rule_id", "losers").first()
    print(
        *[f"{column}: {value}" for column, value in notice.asDict().items()], sep="\n"
    )
    print(f"These tables are written in full to {repair.folder}.")
    print_publish_status(repair.before.snapshot, repair.register.snapshot)


def _report_bulk_repair(repair: Repair) -> None:
    _show_totals(repair.report)
    print(f"The full report is in {repair.folder}.")
    print_publish_status(repair.before.snapshot, repair.register.snapshot)


def _show_totals(report: DataFrame) -> None:
    totals = [
        F.sum(metric).alias(metric) for metric in ("rows_deleted", "children_moved")
    ]
    report.groupBy("status").agg(F.count("*").alias("groups"), *totals).orderBy(
        "status"
    ).show()
