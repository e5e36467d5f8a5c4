"""Check commit atomicity on new storage: readers must never see a partially applied repair."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import stack
from onemark.repair.merge import execute, merge_all
from onemark.sources.compaction import compact_register
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot


class _SimulatedCrash(Exception):
    """An injected failure that interrupts a commit."""


class _CrashingRegister(Register):
    """A register whose commits fail after writing occupations but before writing points."""

    def draft(self) -> DraftSnapshot:
        parent_table = self.roles.parent_table

        class CrashingDraft(DraftSnapshot):
            def append(
                self, name: str, df: DataFrame, *args: Sequence[str]
            ) -> DataFrame:
                if name == parent_table:
                    raise _SimulatedCrash
                return super().append(name, df, *args)

        return CrashingDraft(**vars(super().draft()))


def rehearse_commit(register: Register) -> DataFrame:
    """Exercise `merge_all` with a dry run, a simulated crash, a restart and a rerun.

    Returns the counts visible to a new reader after each stage. Only the restart may change them.
    """
    registers_by_stage = {}
    register = compact_register(register)
    registers_by_stage["initial"] = register.reopen()

    dry_run = merge_all(register)
    registers_by_stage["dry_run"] = register.reopen()

    with suppress(_SimulatedCrash):
        crashing_register = _CrashingRegister(
            register.source, register.snapshot, register.roles
        )
        execute(crashing_register, dry_run.plan, commit=True)
    registers_by_stage["interrupted"] = register.reopen()

    for stage in ("committed", "repeated"):
        merge_all(register.reopen(), commit=True)
        registers_by_stage[stage] = register.reopen()
    return stack(
        _count_stage_rows(stage, view) for stage, view in registers_by_stage.items()
    )


def _count_stage_rows(stage: str, register: Register) -> DataFrame:
    point_ids = register.points.select("globalid", F.lit(True).alias("is_point"))
    parent_refs = register.occupations.select("parentglobalid", F.lit(False))
    counts_by_id = (
        point_ids.union(parent_refs)
        .groupBy("globalid")
        .agg(
            F.count_if("is_point").alias("held"),
            F.count_if(~F.col("is_point")).alias("linked"),
        )
    )
    has_id = F.isnotnull("globalid")
    child_count = F.col("linked")
    totals = counts_by_id.agg(
        F.lit(stage).alias("stage"),
        F.sum("held").alias("points"),
        F.sum(child_count).alias("occupations"),
        F.count_if(has_id & (child_count > 0)).alias("parents"),
        F.sum(F.when(~has_id | (F.col("held") == 0), child_count)).alias("orphans"),
    )
    return totals.fillna(0)
