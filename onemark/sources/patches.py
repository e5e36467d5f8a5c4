"""Copy-on-write updates of a history table's current rows, rewriting only the affected files.

All counts are collected as observed metrics during the write, so validation needs no extra scan.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from onemark.functions.sets import checksum
from onemark.functions.validity import is_current
from onemark.operators.joins import selective_semi_join, stack
from onemark.sources.files import plain_path
from onemark.sources.layout import PARTITION_COLUMN, TableLayout, select_partition
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot
from onemark.sources.stored import StoredTable


def replaced_rows_table_name(table: str) -> str:
    """Return the name of the table where a commit saves the rows it replaced in `table`."""
    return f"former_{table}"


class WriteStats(NamedTuple):
    """The net change in current row count (`gained`) and the new current rows' key `checksum`."""

    gained: int = 0
    checksum: int = 0


@dataclass(frozen=True)
class Patch:
    """The current `rows` of a `table` that match `keys`, and the `files` that contain them.

    `files` is None for a table that is not plain Parquet, which its first commit copies in full.
    `last_start` is the latest validity start among the rows, or None if none of them has one.
    """

    register: Register
    draft: DraftSnapshot
    table: str
    keys: DataFrame
    rows: DataFrame
    count: int
    files: list[str] | None
    last_start: datetime | None

    def replace(self, replacement_df: DataFrame) -> WriteStats:
        """Replace the matched rows. New rows may set their partition with `PARTITION_COLUMN`."""
        roles, (affected_df, unaffected_files) = self.register.roles, self._split()
        cast_columns = [
            replacement_df[field.name].cast(field.dataType)
            for field in affected_df.schema
        ]
        new_df = replacement_df.select(
            *cast_columns, *{PARTITION_COLUMN}.intersection(replacement_df.columns)
        )

        # Union the old rows in again as tombstones, which are applied during the range sort.
        # This avoids shuffling the affected files a second time for a join.
        changes = [(affected_df, 0), (new_df, 1), (self.rows, -1)]
        tagged_df = stack(df.withColumn("_step", F.lit(delta)) for df, delta in changes)
        layout = TableLayout(roles, self.table)
        tagged_df = layout.spread_with_least(
            tagged_df, "_step", self.keys.columns, "_least"
        )
        row_delta = F.when(F.col("_step") == 1, 1).when(F.col("_least") == -1, -1)
        tagged_df = (
            tagged_df.where(F.col("_step") >= 0)
            .withColumn("_step", row_delta)
            .drop("_least")
        )

        is_current_row = is_current(roles.valid_to) if roles.valid_to else F.lit(True)
        delta = F.when(is_current_row, F.col("_step"))
        observation = Observation()
        df = tagged_df.observe(
            observation,
            F.zeroifnull(F.sum(delta)).alias("gained"),
            checksum(self.keys.columns, times=F.greatest(delta, F.lit(0))).alias(
                "checksum"
            ),
        )
        self.draft.adopt(self.table, unaffected_files)
        layout.append(self.draft, df.where(~delta.eqNullSafe(-1)).drop("_step"))
        return WriteStats(*map(int, observation.get.values()))

    def _split(self) -> tuple[DataFrame, StoredTable]:
        """Return the rows of the files to rewrite, and the unaffected files."""
        history_df = self.register.table(self.table)
        stored = self.register.stored(self.table)
        if stored is None:
            return history_df, StoredTable(self.register.spark, history_df.schema)
        return stored.only(self.files).read(), stored.only(
            set(stored.paths).difference(self.files)
        )


def find_rows(
    register: Register,
    draft: DraftSnapshot,
    table: str,
    keys: DataFrame,
    shelf: str | None = None,
) -> Patch:
    """Build a patch for the current rows matching `keys`, saving them to the replaced-rows table.

    If they are known to be in one partition, pass it as `shelf` to skip all other files.
    """
    stored = register.stored(table)
    if stored is None:
        scan_df = register.table(table).withColumn("_file", F.lit(""))
    else:
        candidate_files = select_partition(stored, shelf) if shelf else stored
        scan_df = candidate_files.read(F.col("_metadata.file_path").alias("_file"))
    valid_from = (
        F.col("gdb_from_date") if "gdb_from_date" in scan_df.columns else F.lit(None)
    )
    observation = Observation()
    matched_df = selective_semi_join(register.current(scan_df), keys).observe(
        observation,
        F.count("*").alias("count"),
        F.collect_set("_file").alias("files"),
        F.max(valid_from.try_cast("timestamp_ntz")).alias("last_start"),
    )
    replaced_df = draft.write(replaced_rows_table_name(table), matched_df.drop("_file"))
    count, files, last_start = observation.get.values()
    files = None if stored is None else list(map(plain_path, files))
    return Patch(register, draft, table, keys, replaced_df, count, files, last_start)
