"""The three repair policies and their validation checks."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"

# Maps each failure status to the SQL predicate on a group's totals that triggers it.
CHECKS = {
    # A row or ID also belongs to another group, so the result would depend on processing order.
    "overlap": "contested > 0",
    "no_match": "members = 0",
    "too_few_rows": "members < 2",
    # The survivor has no ID for the occupations to reference.
    "null_survivor_id": "survivor_globalid IS NULL",
    "null_id": "null_ids > 0",
    # Every point is registered with an occupation, so having none suggests a broken foreign key.
    "childless_loser": "childless_losers > 0",
    # Non-survivors share an ID, so fewer occupations would move than their per-row counts add up to.
    "moved_mismatch": "shared_loser_ids > 0",
    # The survivor's record is duplicated, so more than one row would remain.
    "deleted_mismatch": "losers <> members - 1",
}

# Failure message templates; placeholders refer to the columns from `failure_sizes`.
_MESSAGES = {
    "overlap": "{offenders} of its {members} points are also claimed by another group or rule",
    "no_match": "it selects {members} points",
    "too_few_rows": "it has {members} points, and a repair needs 2",
    "null_survivor_id": "{offenders} point, the oldest of {members}, has no id",
    "null_id": "{offenders} of its {members} points have no id",
    "childless_loser": "{offenders} of the points to be deleted have no occupation",
    "moved_mismatch": "{expected} occupations were expected to move, but {actual} would",
    "deleted_mismatch": "{expected} points were expected to be deleted, but {actual} would be",
}


def failure_sizes() -> dict[str, Column]:
    """Return columns for a failed check's violation count, or its expected and actual counts."""
    metrics = {
        "offenders": {
            "overlap": "contested",
            "no_match": "0",
            "null_survivor_id": "1",
            "null_id": "null_ids",
            "childless_loser": "childless_losers",
        },
        "expected": {
            "moved_mismatch": "loser_links",
            "deleted_mismatch": "members - 1",
        },
        "actual": {"moved_mismatch": "children_moved", "deleted_mismatch": "losers"},
    }
    return {name: _case_by_status(exprs) for name, exprs in metrics.items()}


def failure_message() -> Column:
    """Format a failed group's status and `failure_sizes` as a readable message."""
    messages = {
        status: re.sub(r"\{(\w+)\}", r"', \1, '", text)
        for status, text in _MESSAGES.items()
    }
    return _case_by_status(
        {status: f"concat('{status}: {text}')" for status, text in messages.items()}
    )


def _case_by_status(exprs: dict[str, str]) -> Column:
    branches = " ".join(
        f"WHEN '{status}' THEN {expr}" for status, expr in exprs.items()
    )
    return F.expr(f"CASE status {branches} END")


def differs_from_survivor(column: str) -> Column:
    """Return whether a member's value differs from the survivor's; false if either is null."""
    return (F.col(column) != F.col(f"survivor_{column}")).eqNullSafe(True)


@dataclass(frozen=True)
class Policy:
    """Settings for repairing a group once its oldest member is selected as the survivor.

    Attributes:
        identity: Members that differ from the survivor in this column are non-survivors (losers).
        checks: The keys of `CHECKS` that apply; the first that fails is the group's status.
        purges_copies: Whether to delete every other point with one of the group's IDs,
            regardless of its names, rather than just the non-survivors.
        renames: Whether the points with the survivor's ID get the rule's canonical names.
    """

    name: str
    identity: str
    checks: tuple[str, ...]
    purges_copies: bool = False
    renames: bool = False

    def is_loser(self) -> Column:
        """Return whether a member is a non-survivor, whose occupations are reparented."""
        return differs_from_survivor(self.identity)

    def status(self) -> Column:
        """Return the name of the first check that a group's totals fail, or `OK`."""
        branches = " ".join(
            f"WHEN {CHECKS[name]} THEN '{name}'" for name in self.checks
        )
        return F.expr(f"CASE {branches} ELSE '{OK}' END")


EXACT = Policy(
    "exact",
    identity="objectid",
    checks=(
        "overlap",
        "too_few_rows",
        "null_survivor_id",
        "childless_loser",
        "moved_mismatch",
        "deleted_mismatch",
    ),
)
ALIASES = Policy(
    "aliases",
    identity="globalid",
    checks=("overlap", "no_match", "null_id", "childless_loser"),
    purges_copies=True,
    renames=True,
)
PATTERNS = Policy(
    "patterns",
    identity="globalid",
    checks=("overlap", "no_match", "null_survivor_id"),
    renames=True,
)
POLICIES = (EXACT, ALIASES, PATTERNS)
