"""Pack tokenised documents into training sequences, splitting only those that are too long.

Packing is global, but no task processes more than a shard. Only the histogram of chunk lengths is
collected to the driver, where best-two-fit bin packing plans the sequences. Each chunk then looks
up its slot in the plan by its rank among chunks of the same length.
"""

from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onemark.errors import OnemarkError
from onemark.llm.arrays import (
    Ragged,
    batch_udf,
    expand_counts,
    lengths_to_offsets,
    make_struct_array,
)
from onemark.llm.best_two_fit import Layout, plan_bins
from onemark.llm.bpe import ENCODING_BYTES, Codec, unpack_token_ids
from onemark.llm.frames import with_fields
from onemark.llm.vocabulary import Vocabulary
from onemark.operators.joins import shuffle_partitions
from onemark.sources.workspace import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2

_PIECES = "array<struct<piece: int, start: long, length: long, token_ids: binary>>"


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_token: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document, append `end_token`, and split it into chunks of at most `capacity`.

    Returns the id, `piece` (0-based chunk index), `start` (token offset in the document), `length`
    and `token_ids`. Every chunk after a document's first fills a whole sequence. Null or empty text
    yields one chunk containing only the end token. Every row is chunked, even if its id is null or
    duplicated. Empty input gives no chunks, and all other columns are dropped regardless of name.
    """
    codec = Codec(vocabulary)

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        return _chunk_tokens(codec.encode(texts), capacity, end_token)

    chunks = batch_udf(encode_and_chunk, _PIECES, ENCODING_BYTES)(text_column).alias(
        "_pieces"
    )
    return docs.select(id_column, chunks).select(id_column, F.inline("_pieces"))


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    order_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each chunk's 0-based `sequence_id` and `offset` in the sequence, based on its `length`.

    Sequences are filled from offset 0 without gaps. Chunks of equal length are assigned by a hash
    of `order_columns`, so the result does not depend on partitioning or row order; tied rows still
    get different slots. A length that is null or outside 1 to `capacity` raises `OnemarkError`.
    Empty input gives empty output. Other columns pass through unless their names collide with an
    output column.
    """
    input_row = F.struct("*").alias("row")
    order_hash = F.xxhash64(*order_columns).alias("lot")
    materialized = materialize(
        chunks.select(input_row, order_hash, F.col("length").cast("long")), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise OnemarkError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    slot = _lookup_slot(F.col("number"), plan_bins(histogram, capacity))
    assigned_chunks = _number_by_length(materialized, histogram).select(
        "row", slot.alias("slot")
    )
    row = F.col("row")
    for field in ("sequence_id", "offset"):
        row = row.withField(field, F.col("slot")[field])
    return assigned_chunks.select(row.alias("row")).select("row.*")


def assemble_sequences(
    assigned_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence: `token_ids`, `length`, and its chunks' `doc_ids` and `offsets`.

    The offsets mark attention mask boundaries. Sequences are not padded.
    """
    chunk = F.struct("offset", F.col(id_column).alias("id"), "token_ids")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(chunk)).alias("members"),
    )
    token_ids = F.aggregate(
        "members.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    contents = F.struct(
        token_ids.alias("token_ids"),
        F.col("members.id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )
    return with_fields(sequences, contents).drop("members")


def _chunk_tokens(token_ids: pa.Array, capacity: int, end_token: int) -> pa.Array:
    tokens = unpack_token_ids(token_ids)
    doc_lengths = tokens.lengths + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_index, chunk_index = expand_counts(chunk_counts)
    ends = doc_lengths[doc_index] - capacity * (
        chunk_counts[doc_index] - 1 - chunk_index
    )
    starts = np.maximum(ends - capacity, 0)
    terminated_tokens = np.insert(tokens.values, tokens.offsets[1:], end_token)
    chunks = make_struct_array(
        piece=chunk_index.astype(np.int32),
        start=starts,
        length=ends - starts,
        token_ids=Ragged(
            terminated_tokens, lengths_to_offsets(ends - starts)
        ).to_binary(),
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(chunk_counts).astype(np.int32), chunks
    )


def _number_by_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based row `number` ordered by length. Frequent lengths are sharded to avoid skew."""
    rows_per_shard = ceil(sum(histogram.values()) / shuffle_partitions(chunks) / 2)
    shard_counts, length_offsets, total = [], [], 0
    for length, count in sorted(histogram.items()):
        shard_counts += [length, ceil(count / rows_per_shard)]
        length_offsets += [length, total]
        total += count

    def lookup_by_length(pairs: list[int]) -> Column:
        return F.expr(
            f"map({', '.join(f'{value}L' for value in pairs or [0, 0])})[length]"
        )

    sharded = chunks.withColumn("shard", F.pmod("lot", lookup_by_length(shard_counts)))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length",
        "shard",
        (lookup_by_length(length_offsets) + preceding_rows).alias("first"),
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("lot")) - 1
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "number", F.col("first") + index_in_shard
    )


def _lookup_slot(chunk_number: Column, layouts: Iterable[Layout]) -> Column:
    """Return the `sequence_id` and `offset` that the packing plan assigns to `chunk_number`.

    A slot group contains all slots for one length in one layout. Groups are sorted by length and
    cover consecutive ranges of chunk numbers.
    """
    slot_groups, first_sequence = [], 0
    for contents, repeats in layouts:
        offset = 0
        for length, copies in contents.items():
            slot_groups.append((length, first_sequence, offset, copies, repeats))
            offset += length * copies
        first_sequence += repeats
    group_table = np.array(sorted(slot_groups), np.int64).reshape(-1, 5)
    group_offsets = lengths_to_offsets(group_table[:, 3] * group_table[:, 4])

    def find_slots(chunk_numbers: pa.Array) -> pa.Array:
        chunk_numbers = chunk_numbers.to_numpy()
        group_index = np.searchsorted(group_offsets, chunk_numbers, side="right") - 1
        length, base_sequence, offset, copies, _ = group_table[group_index].T
        sequence_index, slot_index = np.divmod(
            chunk_numbers - group_offsets[group_index], copies
        )
        return make_struct_array(
            sequence_id=base_sequence + sequence_index,
            offset=offset + slot_index * length,
        )

    return F.arrow_udf(find_slots, "sequence_id long, offset long")(chunk_number)
