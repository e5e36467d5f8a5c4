"""Exact substring deduplication: remove every byte covered by a window that occurs more than once.

Duplicates are found from a sparse suffix array and its LCPs (`anchors`), built with a distributed
merge sort (`suffix_sort`) of front-coded runs (`suffix_runs`). Comparisons use bytes rather than
hashes, so the result is exact.
"""

from functools import partial
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from onemark.llm.anchors import AnchorFinder, anchors_per_byte, find_common_grams
from onemark.llm.arrays import batch_udf
from onemark.llm.frames import document_key, left_join_as_struct
from onemark.llm.suffix_sort import MESSAGE, SPANS, MergeSort
from onemark.operators.joins import shuffle_partitions
from onemark.sources.workspace import checkpoint_and_release

WINDOW = 200
# Number of entries a task sorts or merges at a time; each uses about 0.5 KB of task memory.
RUN_ENTRIES = 100_000
MAX_FAN_OUT = 8192


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_entries: int = RUN_ENTRIES,
    max_fan_out: int = MAX_FAN_OUT,
    keep_first: bool = False,
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of `window` UTF-8 bytes.

    All occurrences are removed, within and across documents, including overlapping ones. Adds
    `n_bytes`, `n_removed`, `n_spans`, `removed_spans` (maximal byte ranges [`start`, `end`)),
    `kept_bytes`, and `kept_text`, which also drops characters split by a span boundary.

    With `keep_first`, a window's first occurrence, by id and then position, is not marked for
    removal, so the corpus retains one copy. Duplicate rows are then treated as one document.
    Otherwise they match each other and all their text is removed, unless shorter than a window.

    Null text is treated as empty. Ids may be strings, null or non-unique. Texts are read in full,
    and empty input gives empty output. Other columns are preserved unless their names collide with
    an output column. `run_entries` and `max_fan_out` limit task memory and do not affect the result.
    """
    join_key = document_key(id_column, text_column)
    content = F.coalesce(text_column, F.lit("")).cast("binary")
    texts = docs.select(*join_key.values(), content).toDF(*join_key, "text")
    spans = _maximal_spans(
        _repeated_spans(texts, window, run_entries, max_fan_out, keep_first)
    )
    joined_df, struct_column = left_join_as_struct(
        docs, join_key, checkpoint_and_release(spans)
    )
    removed = F.coalesce(F.col(struct_column)["spans"], F.array())
    output_columns = {
        "n_bytes": F.length(content).cast("long"),
        "n_removed": F.coalesce(F.col(struct_column)["n_removed"], F.lit(0)),
        "n_spans": F.size(removed).cast("long"),
        "removed_spans": removed,
        "kept_bytes": batch_udf(_retained_bytes, "binary")(
            content, removed["start"], removed["end"]
        ),
        "kept_text": batch_udf(_retained_text, "string")(
            content, removed["start"], removed["end"]
        ),
    }
    return joined_df.withColumns(output_columns).drop(struct_column)


def _repeated_spans(
    texts: DataFrame, window: int, run_entries: int, max_fan_out: int, keep_first: bool
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    finder = AnchorFinder(window, find_common_grams(texts, total_bytes, window))
    n_partitions = shuffle_partitions(texts)
    n_merges = n_partitions * max(
        ceil(total_bytes * anchors_per_byte(window) / run_entries / n_partitions), 1
    )
    n_levels = next(n for n in count(1) if max_fan_out**n >= n_merges)
    sorter = MergeSort(
        window, run_entries, ceil(n_merges ** (1 / n_levels)), n_levels, keep_first
    )

    def shuffle_by_merge(messages: DataFrame) -> DataFrame:
        partition_id = (F.col("merge") % n_partitions).cast("int")
        return messages.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("merge")

    # Use a deterministic order so that a retried task produces identical runs.
    sorted_df = texts.sortWithinPartitions("doc", "checksum")
    schema = from_arrow_schema(MESSAGE)
    messages = sorted_df.mapInArrow(partial(sorter.form_runs, finder=finder), schema)
    for level in range(1, n_levels):
        messages = shuffle_by_merge(messages).mapInArrow(
            partial(sorter.relay, level=level), schema
        )
    return shuffle_by_merge(messages).mapInArrow(
        sorter.find_repeats, from_arrow_schema(SPANS)
    )


def _maximal_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return `n_removed` and `spans` per document."""
    doc_window = Window.partitionBy("doc", "checksum").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_before = F.count(F.when(F.col("start") > F.col("reach"), 1)).over(doc_window)
    return (
        spans.withColumn("reach", prev_max_end)
        .withColumn("run", gaps_before)
        .groupBy("doc", "checksum", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc", "checksum")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _retained_segments(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> list[list[bytes]]:
    return [
        [text[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])]
        for text, span_starts, span_ends in zip(
            texts.tolist(), starts.tolist(), ends.tolist()
        )
    ]


def _retained_bytes(*columns: pa.Array) -> pa.Array:
    return pa.array([b"".join(segments) for segments in _retained_segments(*columns)])


def _retained_text(*columns: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    return pa.array(
        ["".join(map(decode, segments)) for segments in _retained_segments(*columns)]
    )
