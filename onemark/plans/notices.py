"""Notices that tell the office which points a repair converted to occupations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import age_sort_key, min_age_sort_key
from onemark.operators.ordered import concat_ordered_text, rank_rows
from onemark.plans.changes import CANONICAL
from onemark.plans.plan import SURVIVOR, RepairPlan
from onemark.plans.policy import OK


@dataclass(frozen=True)
class NoticeTemplate:
    """Format of a list of non-survivors: one `entry` per point, populated from `columns`."""

    entry: str
    columns: tuple[str, ...]
    separator: str
    if_none: str | None = None


# Notice templates by policy name, using the wording familiar to the office staff.
NOTICE_TEMPLATES = {
    "exact": NoticeTemplate(
        "Nome: %s | Projeto: %s | ObjectID: %s | GlobalID: %s",
        ("nome_ponto", "projeto", "objectid", "globalid"),
        separator="\n",
    ),
    "aliases": NoticeTemplate(
        "ObjectID: %s\nGlobalID: %s",
        ("objectid", "globalid"),
        separator="\n\n",
        if_none="Nenhuma outra base precisou ser convertida.",
    ),
    "patterns": NoticeTemplate(
        "ObjectID: %s\nGlobalID: %s",
        ("objectid", "globalid"),
        separator="\n\n",
        if_none="Nenhuma.",
    ),
}


def notices(plan: RepairPlan) -> DataFrame:
    """Return one row per group with the survivor, its final names, non-survivors as text and totals.

    The survivor ID columns and `losers` are null for failed groups. A string is limited to 2 GB,
    or about 20 million entries; `notice_entries` returns the same list without that limit.
    """
    template = NOTICE_TEMPLATES[plan.policy.name]
    texts = concat_ordered_text(
        _entries(plan), plan.keys, age_sort_key(), F.col("entry"), template.separator
    )
    groups = plan.groups.join(texts, plan.keys, "left")
    if plan.policy.renames:
        groups = groups.withColumns(
            {name: F.col(source) for name, source in CANONICAL.items()}
        )
    else:
        survivors = plan.members.where(F.col("row_id") == F.col("survivor_row_id"))
        groups = groups.join(
            survivors.select(*plan.keys, *CANONICAL), plan.keys, "left"
        )
    is_ok = F.col("status") == OK
    return groups.select(
        *plan.keys,
        "status",
        *CANONICAL,
        *[F.when(is_ok, F.col(column)).alias(column) for column in SURVIVOR],
        F.when(is_ok, F.coalesce("text", F.lit(template.if_none))).alias("losers"),
        "rows_deleted",
        "children_moved",
    )


def notice_entries(plan: RepairPlan) -> DataFrame:
    """Return one row per non-survivor `entry`, with its `position` in the group's list."""
    return rank_rows(_entries(plan), plan.keys, age_sort_key()).select(
        *plan.keys, "position", "entry"
    )


def _entries(plan: RepairPlan) -> DataFrame:
    non_survivors = plan.losers
    if plan.policy.purges_copies:
        # Under this policy, rows sharing an ID are copies of one point, so list only the oldest.
        oldest = non_survivors.groupBy(*plan.keys, "globalid").agg(
            min_age_sort_key().alias("first")
        )
        non_survivors = oldest.select(*plan.keys, "globalid", "first.*")
    template = NOTICE_TEMPLATES[plan.policy.name]
    return non_survivors.withColumn(
        "entry", F.format_string(template.entry, *template.columns)
    )
