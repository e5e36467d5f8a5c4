"""Atomic commits across multiple Parquet tables.

A run writes its tables to its own directories and then adds one numbered manifest that lists
them. Readers use the latest manifest, so they never see the output of a dry run or an interrupted
run. Nothing is ever overwritten::

    <root>/runs/<run id>/<table>/part-*.parquet
    <root>/runs/<partitioned table>/run=<run id>/<column>=<value>/part-*.parquet
    <root>/snapshots/<number>.json
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from onemark.errors import CommitConflict, OnemarkError
from onemark.operators.parallel import run_concurrently
from onemark.sources.files import WriteOnceFolder
from onemark.sources.stored import StoredTable


@dataclass(frozen=True)
class Snapshot:
    """The tables under `root` as of one commit. Snapshot 0 is the empty initial state.

    Attributes:
        tables: Each table's schema and its data directories and files. Paths under `root` are
            stored relative to it.
        state: Small key-value metadata that jobs persist between runs.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def open(spark: SparkSession, root: str, number: int | None = None) -> Snapshot:
        """Open the snapshot with the given number, or the latest by default."""
        if number == 0:
            return Snapshot(spark, root)
        folder = WriteOnceFolder(spark, str(root))
        number = number or _find_latest_snapshot_number(folder)
        if number == 0:
            return Snapshot(spark, folder.address)
        if _manifest_path(number) not in folder:
            raise OnemarkError(f"{root} has no snapshot {number}")
        return Snapshot(
            spark,
            folder.address,
            number,
            **json.loads(folder.read(_manifest_path(number))),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str) -> list[str]:
        """Return a table's data directories and files, oldest first."""
        return self.tables[name]["parts"] if name in self else []

    def stored(self, name: str) -> StoredTable:
        """Return a table's schema and resolved data paths as a `StoredTable`."""
        if name not in self:
            raise OnemarkError(
                f"snapshot {self.number} of {self.root} has no table {name}"
            )
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = list(map(self._address, self.parts(name)))
        base_path = self.tables[name].get("base")
        return StoredTable(
            self.spark, schema, paths, base_path and self._address(base_path)
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.stored(name).read()

    def draft(self) -> DraftSnapshot:
        """Start the next snapshot. Unmodified tables and state are carried over."""
        return DraftSnapshot(
            self.spark, self.root, self.number + 1, dict(self.tables), dict(self.state)
        )

    def _address(self, path: str) -> str:
        return f"{self.root}/{path}" if path.startswith("runs/") else path


@dataclass(frozen=True)
class DraftSnapshot(Snapshot):
    """An uncommitted snapshot. It reads its own writes; other readers see none until `publish`."""

    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def folder(self) -> str:
        """The directory for this run's unpartitioned tables, with one subdirectory per table."""
        return f"{self.root}/runs/{self.run}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, and return its rows read back from storage."""
        self.tables.pop(name, None)
        return self.append(name, df, partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a table without changing its schema, and return the new rows from storage."""
        path = f"runs/{self.run}/{name}"
        metadata = {"schema": df.schema.jsonValue()}
        if partition_by:
            metadata |= {"base": f"runs/{name}", "partition_by": list(partition_by)}
            path = f"runs/{name}/run={self.run}"
        # Much of a register is hexadecimal ids, which the default codec cannot compress.
        writer = df.write.option("compression", "zstd")
        writer.partitionBy(*partition_by).parquet(self._address(path))
        self.tables[name] = self.tables.get(name, metadata) | {
            "parts": [*self.parts(name), path]
        }
        return self.stored(name).only([self._address(path)]).read()

    def adopt(self, name: str, table: StoredTable) -> None:
        """Define a table over existing files without copying or moving them."""
        runs_prefix = f"{WriteOnceFolder(self.spark, self.root).address}/runs/"
        self.tables[name] = {
            "schema": table.schema.jsonValue(),
            "parts": [path.replace(runs_prefix, "runs/", 1) for path in table.paths],
            "base": table.base,
        }

    def continued(self) -> DraftSnapshot:
        """Return a copy of this draft with a new run directory, so a table can be written again."""
        return DraftSnapshot(
            self.spark, self.root, self.number, dict(self.tables), dict(self.state)
        )

    def publish(self, **state: Any) -> Snapshot:
        """Atomically commit all writes and the given state."""
        manifest = {"tables": dict(self.tables), "state": {**self.state, **state}}
        if not WriteOnceFolder(self.spark, self.root).create(
            _manifest_path(self.number), json.dumps(manifest)
        ):
            raise CommitConflict(
                f"another run has published snapshot {self.number} of {self.root}"
            )
        return Snapshot(self.spark, self.root, self.number, **manifest)


def _manifest_path(number: int) -> str:
    return f"snapshots/{number:010d}.json"


def _find_latest_snapshot_number(folder: WriteOnceFolder) -> int:
    """Find the latest manifest by exponential search. Numbering has no gaps, so skip listing."""
    upper_bound = 1
    while _manifest_path(upper_bound) in folder:
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: _manifest_path(number) not in folder,
    )
