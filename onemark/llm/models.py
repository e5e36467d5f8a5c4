"""Helpers for transferring a bounded-size model between executors and the driver that fits it."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema


def collect_as_arrow(
    df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> pa.Table:
    """Apply `convert` to each batch on the executors and collect the results as an Arrow table.

    The DataFrame must be of bounded size. Batches are compressed for transfer to the driver.
    """

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in map(convert, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch)
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})

    empty_table = pa.table(
        convert(pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema)))
    )
    rows = df.mapInArrow(serialize_batches, "packed binary").collect()
    tables = (
        pa.ipc.open_stream(row.packed).read_all().cast(empty_table.schema)
        for row in rows
    )
    return pa.concat_tables([empty_table, *tables])


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model with its code. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PortableModel(model))


class _PortableModel:
    """Wrapper that unpickles as the model itself, even where this package is not installed."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._model),)
