"""Read tables as streams, either live or replayed from stored data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onemark.functions.validity import timestamp_literal
from onemark.operators.joins import stack
from onemark.schemas import TABLES, to_ddl
from onemark.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from onemark.sources.register import Register
from onemark.sources.snapshots import Snapshot
from onemark.sources.workspace import new_scratch_path

ROWS_PER_STATE_PARTITION = 1_000_000


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``<landing_dir>/<table_name>.parquet`` with the declared schema.

    `batch_bytes` splits a backlog into micro-batches of about that size.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{landing_dir}/{table_name}.parquet")


def replay(
    register: Register,
    create_writer: Callable[..., DataStreamWriter],
    tables: Sequence[str],
    arrival: str,
    num_batches: int = 3,
) -> Snapshot:
    """Backfill a streaming job from stored tables, and return the snapshot it published.

    Rows are replayed in roughly equal batches, ordered by their `arrival` column. After each batch
    lands, the job starts from its checkpoint, catches up and stops, like a scheduled run.
    """
    spark = register.spark
    output = register.snapshot.root
    landing_dir = new_scratch_path(spark, "inbox")
    source_dfs = {name: register.table(name) for name in tables}
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    arrivals_df = stack(df.select(arrival) for df in source_dfs.values())
    row_count, quantiles = arrivals_df.agg(
        F.count("*"), F.percentile_approx(arrival, fractions, 100)
    ).first()
    cutoffs = quantiles[:-1] if quantiles else []
    after_cutoff_flags = [
        (F.col(arrival) > timestamp_literal(cutoff)).eqNullSafe(True).cast("int")
        for cutoff in cutoffs
    ]
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_STATE_PARTITION
    )
    session = _session_with_max_partitions(spark, max_partitions)
    for batch_index in range(len(after_cutoff_flags) + 1):
        for name, df in source_dfs.items():
            batch_df = df.where(sum(after_cutoff_flags, F.lit(0)) == batch_index)
            batch_df.write.mode("append").parquet(f"{landing_dir}/{name}.parquet")
        feeds = [read_feed(session, landing_dir, name) for name in tables]
        create_writer(*feeds, output).trigger(
            availableNow=True
        ).start().awaitTermination()
    return Snapshot.open(spark, output)


def _session_with_max_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Clone the session, capping its shuffle partitions at `max_partitions`.

    Every micro-batch commits every state partition, even empty ones, and adaptive query execution
    cannot coalesce them. A stream takes its state partition count from its session.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, min(int(spark.conf.get(conf_key)), max_partitions))
    return session
