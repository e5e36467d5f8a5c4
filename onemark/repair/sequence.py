"""Apply chained rules in order. This is the only sequential part of `onemark.repair.in_order`.

It runs on executors and processes aggregates rather than individual points. A *lot* is a set of
ids with the same match keys, so any rule selects all of them or none. A *step* is a segment from
`onemark.repair.runs`, with any number of rules, identified by its last rule id.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa

Record = dict[str, Any]

_BATCH_ROWS = 10_000


def settle(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Resolve each connected component in a partition sorted by component and then by rule.

    Each input row is a step, or a lot added to its key at that position; lots without a rule are
    present from the start. Each output row is either a step with the totals `found` for its shared
    keys and any `refusal`, or a `lot` with the step whose survivor it was finally merged into.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    components = (members for _, members in groupby(rows, itemgetter("component")))
    results = (
        result for members in components for result in _resolve_component(members)
    )
    while chunk := list(islice(results, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _resolve_component(rows: Iterable[Record]) -> Iterator[Record]:
    lots_by_key: dict[str, list[Record]] = defaultdict(list)
    merged_by: dict[str | int, int] = {}
    for row in rows:
        if row["keys"] is None:
            lots_by_key[row["key"]].append(row)
            continue
        candidate_lots = (lot for key in row["keys"] for lot in lots_by_key[key])
        shared_lots = [lot for lot in candidate_lots if lot["lot"] not in merged_by]
        selected_lots = [*shared_lots, row["own"]] if row["own"] else shared_lots
        shared_totals = _aggregate_lots(shared_lots)
        totals = _aggregate_lots(selected_lots)
        rejection_reason = _rejection_reason(totals)
        # If the step's own points cause the rejection, some of its rules might still pass.
        needs_split = (
            rejection_reason is not None and _rejection_reason(shared_totals) is None
        )
        yield {
            **row,
            "found": shared_totals,
            "refusal": rejection_reason,
            "divided": needs_split,
        }
        if totals and not rejection_reason:
            merged_by.update((lot["lot"], row["rule_id"]) for lot in selected_lots)
            for key in row["keys"]:
                del lots_by_key[key]
            # Add the survivor under its new match key as a new lot, identified by the step.
            children = totals["children"]
            counts = {
                "rows": 1,
                "holders": 1,
                "children": children,
                "childless": children == 0,
            }
            oldest = {**totals["oldest"], "children": children}
            lots_by_key[row["key"]].append(
                {"lot": row["rule_id"], "oldest": oldest, **counts}
            )

    for lot_id, rule_id in reversed(merged_by.items()):
        merged_by[lot_id] = merged_by.get(rule_id, rule_id)
        if isinstance(lot_id, str):
            yield {"lot": lot_id, "rule_id": merged_by[lot_id]}


def _aggregate_lots(lots: list[Record]) -> Record | None:
    """Aggregate lots into one record. The input repeats a lot for each selected key it matches."""
    if not lots:
        return None
    by_id = {lot["lot"]: lot for lot in lots}
    return {
        "rows": sum(lot["rows"] for lot in lots),
        "oldest": min(
            (lot["oldest"] for lot in lots), key=lambda age: tuple(age.values())
        ),
        "null_id": None in by_id,
        **{
            k: sum(lot[k] for lot in by_id.values())
            for k in ("holders", "children", "childless")
        },
    }


def _rejection_reason(totals: Record | None) -> str | None:
    if totals and totals["null_id"]:
        return "null_id"
    if totals and totals["childless"] > (totals["oldest"]["children"] == 0):
        return "childless_loser"
    return None
