"""A register's source tables, overlaid with the changes published by repair jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from onemark.errors import OnemarkError
from onemark.functions.sets import tables_fingerprint
from onemark.functions.validity import current_view
from onemark.operators.joins import stack
from onemark.operators.parallel import run_concurrently
from onemark.roles import Roles
from onemark.schemas import PHOTO, PHOTO_KINDS, TABLES, Schema, check_schema
from onemark.sources.files import plain_path
from onemark.sources.layout import TableLayout
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.stored import StoredTable
from onemark.sources.workspace import new_scratch_path

CATALOG_PREFIX = "catalog:"


def last_row_id_key(table_name: str) -> str:
    """Return the snapshot state key for a table's `row_id` high-water mark."""
    return f"last row id of {table_name}"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, or the table of that name in ``catalog:<database>``.

    A table with a declared schema is validated against it.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    else:
        df = _read_parquet(spark, f"{source}/{name}.parquet", TABLES.get(name, {}))
    return check_schema(df, TABLES.get(name, {}), name)


def _read_parquet(spark: SparkSession, path: str, declared_schema: Schema) -> DataFrame:
    """Read Parquet without inferring string partition values like ``projeto=0042`` as numbers."""
    df = spark.read.parquet(path)
    mistyped = [
        name
        for name, dtype in df.dtypes
        if declared_schema.get(name) == "string" != dtype
    ]
    partition_cols = [
        name
        for name in mistyped
        if any(f"/{name}=" in file for file in df.inputFiles())
    ]
    fields = [
        StructField(f.name, StringType()) if f.name in partition_cols else f
        for f in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path) if partition_cols else df


@dataclass(frozen=True)
class Register:
    """A consistent view of the register's tables.

    Attributes:
        source: The read-only input. A plain directory of tables is treated as snapshot 0.
        snapshot: The output published so far, which takes precedence over the source.
        stamp: State entries to publish with the next commit, whichever job makes it.
    """

    source: Snapshot
    snapshot: Snapshot
    roles: Roles = Roles()
    stamp: Mapping[str, Any] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @staticmethod
    def open(
        spark: SparkSession,
        source: str,
        output: str | None = None,
        roles: Roles = Roles(),
    ) -> Register:
        """Open `source` as of the latest commit under `output`.

        `source` is anything `read_table` accepts, or the output directory of earlier jobs. Without
        `output`, jobs write to a new scratch directory, which suits reports and dry runs.
        """
        in_catalog = str(source).startswith(CATALOG_PREFIX)
        source_snapshot = (
            Snapshot(spark, source) if in_catalog else Snapshot.open(spark, source)
        )
        if output is None:
            return Register(
                source_snapshot,
                Snapshot(spark, new_scratch_path(spark, "output")),
                roles,
            )
        return Register(source_snapshot, Snapshot.open(spark, output), roles)

    @property
    def spark(self) -> SparkSession:
        """The session used to read the tables."""
        return self.snapshot.spark

    @property
    def revision(self) -> list[str]:
        """A version token for the points and occupations, whichever output contains them."""
        table_names = (self.roles.parent_table, self.roles.child_table)
        return [
            part for name in table_names for part in self._holder(name).parts(name)[-1:]
        ]

    def at(self, snapshot: Snapshot) -> Register:
        """Return this register as of another snapshot."""
        return replace(self, snapshot=snapshot, stamp={})

    def stamped(self, state: Mapping[str, Any]) -> Register:
        """Return a copy whose next commit also publishes the given state entries."""
        return replace(self, stamp=state)

    def recall(self, key: str, default: Any = None) -> Any:
        """Look up a state value in this output, falling back to the nearest upstream output."""
        return next((s.state[key] for s in self.lineage() if key in s.state), default)

    def lineage(self) -> Iterator[Snapshot]:
        """Yield this output's snapshot, then each upstream snapshot back to the original source."""
        yield self.snapshot
        yield (upstream := self.source)
        while "source" in upstream.state:
            yield (upstream := Snapshot.open(self.spark, **upstream.state["source"]))

    def reopen(self) -> Register:
        """Return this register as of the latest published snapshot."""
        return self.at(Snapshot.open(self.spark, self.snapshot.root))

    def draft(self) -> DraftSnapshot:
        """Start the next snapshot, recording the source so the output can be opened on its own."""
        draft = self.snapshot.draft()
        draft.state.update(self.stamp)
        if self.source.root != draft.root:
            draft.state["source"] = {
                "root": self.source.root,
                "number": self.source.number,
            }
        return draft

    def table(self, name: str) -> DataFrame:
        """Return the published table, falling back to the source. Files are listed only once."""
        if name not in self._opened:
            snapshot = self._holder(name)
            read = (
                snapshot.read
                if name in snapshot
                else partial(read_table, self.spark, snapshot.root)
            )
            self._opened[name] = read(name)
        return self._opened[name]

    def published(self, name: str) -> DataFrame | None:
        """Return the table if this output or an upstream one has published it, otherwise None."""
        snapshot = self._holder(name)
        return snapshot.read(name) if name in snapshot else None

    def stored(self, name: str) -> StoredTable | None:
        """Return a table's files, or None if they may not fully define it, as in a catalog."""
        snapshot = self._holder(name)
        df = self.table(name)
        if snapshot.root.startswith(CATALOG_PREFIX):
            return None
        files = list(map(plain_path, df.inputFiles()))
        if name in snapshot:
            return snapshot.stored(name).only(files)
        base_path = f"{snapshot.root}/{name}.parquet"
        if not any("=" in file.removeprefix(base_path) for file in files):
            return StoredTable(self.spark, df.schema, files)
        # A file whose path does not start with the base path would lose its partition columns.
        all_under_base = all(file.startswith(f"{base_path}/") for file in files)
        return (
            StoredTable(self.spark, df.schema, files, base_path)
            if all_under_base
            else None
        )

    def current(self, history_df: DataFrame) -> DataFrame:
        """Filter a point or occupation history to its current rows."""
        return (
            current_view(history_df, self.roles.valid_to)
            if self.roles.valid_to
            else history_df
        )

    @cached_property
    def point_history(self) -> DataFrame:
        """Every stored version of every point."""
        return self.table(self.roles.parent_table)

    @cached_property
    def occupation_history(self) -> DataFrame:
        """Every stored version of every occupation."""
        return self.table(self.roles.child_table)

    @cached_property
    def points(self) -> DataFrame:
        """The current points."""
        return self.current(self.point_history)

    def points_named(self, projects: list[str], names: list[str]) -> DataFrame:
        """Return a superset of the current points whose match key is in these projects and names.

        In files written by commits, data skipping avoids reading the other points.
        """
        table_name = self.roles.parent_table
        if table_name not in (snapshot := self._holder(table_name)):
            return self.points
        layout = TableLayout(self.roles, table_name)
        return self.current(
            layout.perhaps_named(snapshot.stored(table_name), projects, names)
        )

    @cached_property
    def occupations(self) -> DataFrame:
        """The current occupations."""
        return self.current(self.occupation_history)

    @cached_property
    def photos(self) -> DataFrame:
        """The union of all photo tables, with a `kind` column."""

        def read_photos(kind: str) -> DataFrame:
            return self.table(f"photos_{kind}").select(
                F.lit(kind).alias("kind"), *PHOTO
            )

        return stack(
            run_concurrently(
                self.spark, [partial(read_photos, kind) for kind in PHOTO_KINDS]
            )
        )

    @cached_property
    def attachments(self) -> DataFrame:
        """The image files."""
        return self.table("attachments")

    def add_rows(self, tables: Mapping[str, DataFrame]) -> Register:
        """Append and publish new rows, keyed by table name, on top of the repairs made so far.

        The append is idempotent: the rows' fingerprint is committed with them, so adding identical
        input again is a no-op. Any other input is rejected if one of its row ids already exists.
        """
        tables = {
            name: check_schema(df, TABLES.get(name, {}), name).to(
                self.table(name).schema
            )
            for name, df in tables.items()
        }
        idempotency_key = f"added rows {tables_fingerprint(tables)}"
        if self.recall(idempotency_key):
            return self
        draft = self.draft()
        run_concurrently(
            self.spark, [partial(self._add, draft, *table) for table in tables.items()]
        )
        return self.at(draft.publish(**{idempotency_key: draft.number}))

    def extend(self, draft: DraftSnapshot, name: str, df: DataFrame) -> None:
        """Append to a job-managed table, inheriting an upstream output's rows if it has any."""
        if name not in draft and name in (snapshot := self._holder(name)):
            draft.adopt(name, snapshot.stored(name))
        draft.append(name, df)

    def _add(self, draft: DraftSnapshot, name: str, df: DataFrame) -> None:
        existing_df = self.table(name)
        if (
            "row_id" in df.columns
            and not existing_df.join(df, "row_id", "left_semi").isEmpty()
        ):
            raise OnemarkError(f"{name} already has some of these row ids")
        if last_id := self.recall(last_row_id_key(name)):
            draft.state[last_row_id_key(name)] = max(
                last_id, df.agg(F.max("row_id")).first()[0] or 0
            )
        if name not in draft:
            stored = self.stored(name)
            draft.adopt(name, stored or StoredTable(self.spark, existing_df.schema))
            df = df if stored else existing_df.union(df)
        if name in (self.roles.parent_table, self.roles.child_table):
            layout = TableLayout(self.roles, name)
            layout.append(draft, layout.spread(df))
        else:
            draft.append(name, df)

    def _holder(self, name: str) -> Snapshot:
        """Return the newest snapshot containing the table, falling back to the original source."""
        for snapshot in self.lineage():
            if name in snapshot:
                break
        return snapshot
