"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Everything an application puts there lies under ``onemark/<application id>``. Results read from it
lazily, so it stays unless it was written inside a `temporary_workspace`.
"""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from onemark.errors import OnemarkError
from onemark.sources.files import WriteOnceFolder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It is required except in local mode, which defaults to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise OnemarkError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="onemark-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Its DataFrames are only valid inside it."""
    with WriteOnceFolder(
        spark, _application_folder(spark)
    ).temporary_subfolder() as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to scratch storage for reuse, and read it back with `spark` or its own session.

    Unlike a cache, a written table survives executor loss. It also gives the optimizer accurate
    size statistics, so it is broadcast only if it is small.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a small result of large shuffles, and delete the shuffle files immediately.

    Spark would otherwise keep those files until garbage collection triggers their cleanup.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    checkpointed_df = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/onemark/{spark.sparkContext.applicationId}"
