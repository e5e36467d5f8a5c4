"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import re
from collections import defaultdict
from datetime import date, datetime

from tests.tables import read_rows


def current(data_dir, table="bases_history"):
    rows = read_rows(data_dir, table)
    return [r for r in rows if r["gdb_to_date"] and r["gdb_to_date"].date() == date.max]


def normalize_text(text):
    return None if text is None else text.strip(" ").upper()


def key(point):
    names = normalize_text(point["projeto"]), normalize_text(point["nome_ponto"])
    return None if None in names else names


def age(point):
    return point["created_date"] or datetime.max, point["objectid"], point["row_id"]


def group_rows(rows, key_func):
    """Group rows by `key_func`, dropping null keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    groups.pop(None, None)
    return dict(groups)


def components(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def identity_clusters(points):
    """Cluster points linked by match key, `globalid` or `objectid`, oldest member first."""
    key_funcs = [key, lambda p: p["globalid"], lambda p: p["objectid"]]
    groups = [
        group
        for key_func in key_funcs
        for group in group_rows(points, key_func).values()
    ]
    edges = [(group[0]["row_id"], p["row_id"]) for group in groups for p in group]
    component_by_row = components([p["row_id"] for p in points], edges)
    return list(
        group_rows(
            sorted(points, key=age), lambda p: min(component_by_row[p["row_id"]])
        ).values()
    )


def merge_as_aliases(selected, points, occupations):
    """Merge the selected points in place. Return status, survivor, deleted and reparented counts."""
    if not selected:
        return "no_match", None, 0, 0
    survivor = min(selected, key=age)
    ids = {p["globalid"] for p in selected}
    loser_ids = ids - {survivor["globalid"]}
    loser_children = [o for o in occupations if o["parentglobalid"] in loser_ids]
    if None in ids:
        return "null_id", survivor, 0, 0
    if loser_ids - {o["parentglobalid"] for o in loser_children}:
        return "childless_loser", survivor, 0, 0
    for occupation in loser_children:
        occupation["parentglobalid"] = survivor["globalid"]
    count_before = len(points)
    points[:] = [p for p in points if p is survivor or p["globalid"] not in ids]
    return "ok", survivor, count_before - len(points), len(loser_children)


def run_rules_in_order(rules, points, occupations):
    """Apply alias rules sequentially, in place, and return a report row for each."""

    def parse_names(text):
        return (
            []
            if text is None
            else [normalize_text(p) for p in re.split(r"\s*,\s*", text, flags=re.ASCII)]
        )

    report = []
    for rule in sorted(rules, key=lambda r: r["rule_id"]):
        rule_keys = {
            (a, b)
            for a in parse_names(rule["projects"])
            for b in parse_names(rule["points"])
        }
        selected = [p for p in points if key(p) in rule_keys]
        status, survivor, *counts = merge_as_aliases(selected, points, occupations)
        if status == "ok":
            survivor.update(
                projeto=rule["canonical_project"], nome_ponto=rule["canonical_point"]
            )
        row_id = survivor and survivor["row_id"]
        report.append((rule["rule_id"], status, len(selected), row_id, *counts))
    return report
