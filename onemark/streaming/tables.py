"""Append-only tables for streaming jobs. Each batch is written once; files are never rewritten."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import semi_join, last_per_key, shuffle_partitions, stack
from onemark.sources.snapshots import DraftSnapshot, Snapshot


@dataclass(frozen=True)
class KeyedResult:
    """A result table with one row per key. Batches append changed rows; reads return the latest."""

    name: str
    key: Sequence[str]

    def upsert(self, draft: DraftSnapshot, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key."""
        draft.append(self.name, df.withColumn("_snapshot", F.lit(draft.number)))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return last_per_key(snapshot.read(self.name), self.key, ["_snapshot"]).drop(
            "_snapshot"
        )


@dataclass(frozen=True)
class GroupedResult:
    """A result table with any number of rows per key. Batches write all rows for affected keys."""

    name: str
    key: Sequence[str]

    def restate(
        self, draft: DraftSnapshot, affected_keys: DataFrame, df: DataFrame
    ) -> None:
        """Replace the rows for `affected_keys` (never null), clearing keys absent from `df`."""
        packed_df = df.select(
            *self.key, F.struct(df.drop(*self.key).columns).alias("_row")
        )
        changes = stack([affected_keys.distinct(), packed_df])
        draft.append(self.name, changes.withColumn("_snapshot", F.lit(draft.number)))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return each key's rows from the latest batch that updated it."""
        changes = snapshot.read(self.name)
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_snapshot").alias("_snapshot")
        )
        return semi_join(changes.where(F.isnotnull("_row")), latest_versions).select(
            *self.key, "_row.*"
        )


@dataclass(frozen=True)
class PartitionedStateTable:
    """State that later batches reread from a table, as one key's rows may not fit in a state store.

    Rows are hash-partitioned by key. As with Spark's own state, the partition count is fixed at
    the number of shuffle partitions in the stream's first run.
    """

    name: str
    key: Sequence[str]

    def add(self, draft: DraftSnapshot, df: DataFrame) -> DataFrame:
        """Append the rows and return them as stored."""
        draft.state.setdefault("buckets", shuffle_partitions(df))
        bucketed_df = df.withColumn("bucket", self._bucket(draft)).hint(
            "rebalance", "bucket"
        )
        return draft.append(self.name, bucketed_df, ["bucket"]).drop("bucket")

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows."""
        return snapshot.read(self.name).drop("bucket")

    def matching(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, using partition pruning to skip other buckets."""
        buckets = keys.agg(F.collect_set(self._bucket(snapshot))).scalar()
        pruned_df = snapshot.read(self.name).where(
            F.array_contains(buckets, F.col("bucket"))
        )
        return semi_join(pruned_df.drop("bucket"), keys.select(*self.key))

    def _bucket(self, snapshot: Snapshot) -> Column:
        # Cast to string so that equal values hash the same regardless of numeric type width.
        key_hash = F.xxhash64(*[F.col(column).cast("string") for column in self.key])
        return F.pmod(key_hash, F.lit(snapshot.state["buckets"]))
