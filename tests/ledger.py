"""In-memory reference register that applies repairs and edits row by row to verify pipelines."""

from collections import Counter
from datetime import date

from onemark.schemas import POINT
from tests.brute_force import age, group_rows, key
from tests.tables import OPEN_END_DATE, read_rows


def is_current(row):
    return row["gdb_to_date"] is not None and row["gdb_to_date"].date() == date.max


def get_latest_edits(edits):
    valid_edits = [
        e for e in edits if e["op"] in ("insert", "update", "delete") and e["edited_at"]
    ]
    sorted_edits = sorted(valid_edits, key=lambda e: (e["edited_at"], e["edit_id"]))
    return {e["objectid"]: e for e in sorted_edits if e["objectid"] is not None}


class ReferenceRegister:
    """Records changes as versions valid from `now`. Repairs preserve the source row's `row_id`."""

    def __init__(self, data_dir):
        self.bases = read_rows(data_dir, "bases_history")
        self.visits = read_rows(data_dir, "occupations_history")
        self.now = None

    @property
    def points(self):
        return sorted(filter(is_current, self.bases), key=age)

    @property
    def occupations(self):
        return list(filter(is_current, self.visits))

    def close(self, row):
        row.update(gdb_to_date=self.now, closed=self.now)

    def renew(self, history, row, **updates):
        if any(row[column] != value for column, value in updates.items()):
            history.append(
                row | updates | {"gdb_from_date": self.now, "opened": self.now}
            )
            self.close(row)

    def move(self, parent_mapping):
        for occupation in self.occupations:
            if (parent_id := occupation["parentglobalid"]) in parent_mapping:
                self.renew(
                    self.visits, occupation, parentglobalid=parent_mapping[parent_id]
                )

    def apply(self, changes):
        """Upsert or delete each record based on its change: an edit or a row of point values."""
        records = group_rows(self.points, lambda p: p["objectid"])
        for objectid, change in changes.items():
            rows = records.get(objectid, [])
            values = {column: change[column] for column in POINT}
            is_delete = change.get("op") == "delete"
            if is_delete or len(rows) != 1 or not values.items() <= rows[0].items():
                for row in rows:
                    self.close(row)
                if not is_delete:
                    validity = {"gdb_from_date": self.now, "gdb_to_date": OPEN_END_DATE}
                    self.bases.append(change | validity | {"row_id": 0})

    def sound_groups(self, points=None):
        """Return the duplicate groups that pass the exact policy's checks, oldest member first."""
        groups = group_rows(self.points if points is None else points, key)
        groups = {
            match_key: group for match_key, group in groups.items() if len(group) > 1
        }
        groups_per_id = Counter(
            i for group in groups.values() for i in {p["globalid"] for p in group}
        )
        parent_ids = {o["parentglobalid"] for o in self.occupations}

        def is_valid_group(survivor, *losers):
            loser_ids = [loser["globalid"] for loser in losers]
            return (
                all(
                    i is not None and groups_per_id[i] == 1
                    for i in [survivor["globalid"], *loser_ids]
                )
                and len(parent_ids.intersection(loser_ids)) == len(loser_ids)
                and all(loser["objectid"] != survivor["objectid"] for loser in losers)
            )

        return {
            match_key: group
            for match_key, group in groups.items()
            if is_valid_group(*group)
        }

    def merge(self, groups):
        """Merge validated duplicate groups and return their losers."""
        pairs = [(loser, survivor) for survivor, *losers in groups for loser in losers]
        self.move(
            {loser["globalid"]: survivor["globalid"] for loser, survivor in pairs}
        )
        for loser, _ in pairs:
            self.close(loser)
        return [loser for loser, _ in pairs]

    def merge_by_id(self, selected, purge, **canonical_names):
        """Merge the selected points using the aliases policy if `purge`, else the patterns policy."""
        survivor_id = selected[0]["globalid"] if selected else None
        loser_ids = {p["globalid"] for p in selected} - {survivor_id}
        childless_ids = loser_ids - (
            {o["parentglobalid"] for o in self.occupations} - {None}
        )
        if survivor_id is None or (purge and childless_ids):
            return
        self.move(dict.fromkeys(loser_ids - {None}, survivor_id))
        for p in self.points if purge else selected:
            is_survivor_copy = (
                purge and p["globalid"] == survivor_id and p is not selected[0]
            )
            if is_survivor_copy or p["globalid"] in loser_ids - {None}:
                self.close(p)
        for p in self.points:
            if p["globalid"] == survivor_id:
                self.renew(self.bases, p, **canonical_names)
