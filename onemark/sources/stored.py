"""A file-level view of a Parquet table, for reading or excluding a subset of its files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from onemark.operators.joins import stack


@dataclass(frozen=True)
class StoredTable:
    """Parquet files and directories with a common schema.

    Attributes:
        schema: The columns to read. A file's extra columns are ignored and missing ones are null.
        base: The base path of a partitioned table. Its ``column=value`` directories supply the
            partition columns and enable partition pruning. Files elsewhere store all their columns.
    """

    spark: SparkSession
    schema: StructType
    paths: Sequence[str] = ()
    base: str | None = None

    def only(self, paths: Iterable[str]) -> StoredTable:
        """Return the table restricted to the given paths."""
        return replace(self, paths=sorted(paths))

    def read(self, *extra_columns: Column) -> DataFrame:
        """Read the table with `extra_columns`, which may reference the file `_metadata` column."""
        partitioned, unpartitioned = [], []
        for path in self.paths:
            (
                partitioned
                if self.base and path.startswith(f"{self.base}/")
                else unpartitioned
            ).append(path)
        scans = (
            [self._scan(partitioned, extra_columns, basePath=self.base)]
            if partitioned
            else []
        )
        if unpartitioned or not partitioned:
            scans.append(
                self._scan(unpartitioned, extra_columns, recursiveFileLookup="true")
            )
        return stack(scans)

    def _scan(
        self, paths: list[str], extra_columns: Sequence[Column], **options: str
    ) -> DataFrame:
        # Spark treats paths as glob patterns, and partition values may contain any character.
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        df = (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*escaped_paths)
        )
        return df.select(*[f"`{name}`" for name in self.schema.names], *extra_columns)
