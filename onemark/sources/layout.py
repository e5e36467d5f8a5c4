"""Partitioning and clustering of the point and occupation files written by commits.

Points are range-clustered by match key, and occupations by foreign key. A duplicate group or a
point's children therefore span one or two files, which are all that a later commit has to rewrite.
The match key is stored alongside the table's own columns, because Parquet data skipping works on a
plain column but not on ``upper(trim(name))``.

Files are partitioned into directories by `PARTITION_COLUMN`. Closed versions have their own
partition, which commits never rewrite.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from onemark.functions.names import folded
from onemark.functions.sets import row_hash
from onemark.functions.validity import is_current
from onemark.roles import Roles
from onemark.sources.snapshots import DraftSnapshot
from onemark.sources.stored import StoredTable

PARTITION_COLUMN = "_shelf"
_POSITION_COLUMN = "_place_in_range"


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of the parent or child table defined in `roles`."""

    roles: Roles
    table: str

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows by range. A current row may set its own `PARTITION_COLUMN` value."""
        return self._ranges(df).drop(_POSITION_COLUMN)

    def spread_with_least(
        self, df: DataFrame, value_col: str, keys: list[str], output_col: str
    ) -> DataFrame:
        """Apply `spread` and add the minimum `value_col` over a row's duplicates as `output_col`.

        Both use one shuffle. Duplicates have equal range partitioning columns and equal `keys`.
        """
        window = Window.partitionBy(
            *dict.fromkeys([*self._order, _POSITION_COLUMN, *keys])
        )
        return (
            self._ranges(df, value_col)
            .withColumn(output_col, F.min(value_col).over(window))
            .drop(_POSITION_COLUMN)
        )

    def append(self, draft: DraftSnapshot, df: DataFrame) -> DataFrame:
        """Append the output of `spread` to the draft's table, and return the rows as stored."""
        return draft.append(
            self.table, df.sortWithinPartitions(self._order), [PARTITION_COLUMN]
        )

    def perhaps_named(
        self, points: StoredTable, *filter_values: list[str]
    ) -> DataFrame:
        """Return points matching the given projects and names, plus those without a stored key."""
        key_fields = [StructField(key, StringType()) for key in self._keys]
        df = replace(points, schema=StructType([*points.schema, *key_fields])).read()
        for key, values in zip(self._keys, filter_values, strict=True):
            normalized_values = [
                folded(F.lit(value).cast("string")) for value in values
            ]
            df = df.where(F.col(key).isin(normalized_values) | F.isnull(key))
        return df.drop(*self._keys)

    def _ranges(self, df: DataFrame, *unhashed_cols: str) -> DataFrame:
        partition = (
            F.coalesce(PARTITION_COLUMN, F.lit("current"))
            if PARTITION_COLUMN in df.columns
            else F.lit("current")
        )
        if self.roles.valid_to:
            partition = F.when(is_current(self.roles.valid_to), partition).otherwise(
                "closed"
            )
        # A trailing tiebreaker lets a skewed match key or foreign key span multiple ranges.
        row_col = self.roles.row
        tiebreaker = (
            F.col(row_col)
            if row_col in df.columns
            else row_hash(df.drop(*unhashed_cols))
        )
        keyed = df.withColumns(
            {PARTITION_COLUMN: partition, **self._keys, _POSITION_COLUMN: tiebreaker}
        )
        return keyed.repartitionByRange(*self._order, _POSITION_COLUMN)

    @property
    def _keys(self) -> dict[str, Column]:
        roles = self.roles
        name_cols = (
            (roles.project, roles.name) if self.table == roles.parent_table else ()
        )
        return {f"_folded_{column}": folded(column) for column in name_cols}

    @property
    def _order(self) -> list[str]:
        return [PARTITION_COLUMN, *(self._keys or [self.roles.link])]


def select_partition(table: StoredTable, shelf: str) -> StoredTable:
    """Restrict the table to files whose partition value is `shelf`."""
    return table.only(
        file for file in table.paths if f"/{PARTITION_COLUMN}={shelf}/" in file
    )
