"""A streaming sink that commits each micro-batch exactly once, to any number of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from onemark.errors import OnemarkError
from onemark.sources.files import WriteOnceFolder
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import temporary_workspace


def create_batch_writer(
    job_name: str,
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DraftSnapshot, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that stages each micro-batch in a draft with `write_batch` and publishes it.

    The batch id is committed with the tables. A batch that Spark retries after a crash is therefore
    skipped if it was already committed, and otherwise reprocessed from the same snapshot. The
    stream's checkpoint is also stored under `output`, so each job needs its own output directory.

    A batch belongs to the stream's own session, which may have adaptive query execution disabled.
    Read it back through `draft.spark` before joining it.
    """
    spark = stream.sparkSession
    owner = Snapshot.open(spark, output).state.get("stream")
    if owner not in (None, job_name):
        raise OnemarkError(
            f"{output} belongs to the stream job {owner}, not to {job_name}"
        )
    if owner and "checkpoint" not in WriteOnceFolder(spark, output):
        raise OnemarkError(
            f"{output} has lost its checkpoint, so the job cannot be resumed"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.open(spark, output)
        if batch_id <= snapshot.state.get("batch", -1):
            # Stateful operators only save their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = snapshot.draft()
        with temporary_workspace(spark):
            write_batch(draft, batch_df)
        draft.publish(stream=job_name, batch=batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{output}/checkpoint")
