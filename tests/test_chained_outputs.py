"""Test resuming and undoing a job in a new output chained from its original output."""

from collections import Counter

import pytest

from onemark import Register, RepairError, merge_all, merge_by_alias_rules, merge_exact
from onemark.history.journal import MERGED_RECORDS
from onemark.history.merges import reattach_orphans
from onemark.repair.resumable import finished_rules, merge_in_batches
from onemark.repair.undo import can_undo, undo_last_repair
from tests.tables import (
    make_chained_register,
    day,
    point,
    rule,
    make_occupations,
    values,
)


@pytest.fixture
def two_pairs(register):
    points = [point("A"), point("B", 2), point("C", 1, "P2"), point("D", 2, "P2")]
    # The rules swap the survivors' names, so recomputing the plan would merge all four points.
    rules = [rule("1332", "MR43", "1332", "P2"), rule("1332", "P2")]
    return register(points, make_occupations(*"ABCD"), alias_rules=rules)


def current(register):
    return values(register.points), values(register.occupations)


def test_interrupted_job_resumes_from_stored_plan(two_pairs):
    rules_df = two_pairs.table("alias_rules")
    interrupted = merge_in_batches(two_pairs, rules_df, batches=2, max_commits=1)
    completed = merge_in_batches(
        make_chained_register(interrupted), rules_df, batches=2
    )
    assert values(completed.points, "globalid") == Counter("AC")
    assert current(completed) == current(merge_by_alias_rules(two_pairs, rules_df))
    assert values(finished_rules(completed), "rule_id", "times_applied") == Counter(
        [(1, 1), (2, 1)]
    )

    pending = merge_in_batches(
        make_chained_register(completed),
        rules_df.where("rule_id = 1"),
        batches=1,
        max_commits=0,
    )
    assert finished_rules(pending).isEmpty()
    with pytest.raises(RepairError, match="other rules"):
        merge_in_batches(make_chained_register(pending), rules_df, batches=2)


def test_undo_reverts_last_repair_once_and_preserves_earlier_repairs(two_pairs):
    first = merge_exact(two_pairs, "1332", "MR43", commit=True).register
    second = merge_exact(
        make_chained_register(first), "1332", "P2", commit=True
    ).register
    reverted = undo_last_repair(make_chained_register(second))
    assert current(reverted) == current(first)
    assert values(reverted.table(MERGED_RECORDS), "objectid") == Counter([2])
    assert values(second.reopen().points, "globalid") == Counter("AC")
    assert not can_undo(reverted) and not can_undo(make_chained_register(reverted))


def test_cannot_undo_repair_after_later_commit_in_chained_output(two_pairs):
    first = merge_exact(two_pairs, "1332", "MR43", commit=True).register
    assert not can_undo(
        merge_all(make_chained_register(first), commit=True, at=day(9)).register
    )


def test_repair_can_be_fully_undone_after_noop_commit(spark, two_pairs):
    repaired = merge_all(two_pairs, commit=True).register
    output_dir = reattach_orphans(repaired, commit=True).register.snapshot.root
    reverted = undo_last_repair(Register.open(spark, output_dir, output_dir))
    assert values(reverted.points) == values(two_pairs.points)
    assert values(reverted.occupations, "parentglobalid") == Counter("ABCD")
    assert reverted.table(MERGED_RECORDS).isEmpty()
