from collections import Counter
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onemark import OnemarkError
from onemark.llm import queries
from onemark.llm.best_two_fit import Layout, plan_bins
from onemark.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from tests.llm.brute_force import best_two_fit, sequence_lengths
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def test_swaps_smallest_item_for_better_fitting_pair():
    # Greedy packing gives 5 + 4, then 4 + 3 + 2, and needs a third bin for the last 2.
    assert list(plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        Layout({5: 1, 3: 1, 2: 1}, 1),
        Layout({4: 2, 2: 1}, 1),
    ]


def test_plan_size_is_bounded_for_large_item_counts():
    layouts = list(
        plan_bins({length: 10**9 + length**2 for length in range(1, 257)}, 256)
    )
    assert len(layouts) < 1000


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20)))
def test_plan_assigns_each_item_once_within_bin_capacity(histogram):
    planned = Counter()
    for contents, repeats in plan_bins(histogram, 30):
        assert (
            repeats > 0 and 0 < sum(length * n for length, n in contents.items()) <= 30
        )
        planned.update({length: n * repeats for length, n in contents.items()})
    assert planned == histogram


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6)))
def test_plan_matches_brute_force(histogram):
    bins = [
        contents
        for contents, repeats in plan_bins(histogram, 30)
        for _ in range(repeats)
    ]
    assert bins == list(map(Counter, best_two_fit(Counter(histogram).elements(), 30)))


def test_splits_only_oversized_documents_with_remainder_in_first_chunk(
    spark, vocabulary
):
    docs = table(spark, enumerate([None, "", *[" a" * n for n in (7, 8, 15, 18)]]))
    chunks = chunk_documents(docs, vocabulary, capacity=8).drop("token_ids").collect()
    assert sorted(map(tuple, chunks)) == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 8),
        *[(3, 0, 0, 1), (3, 1, 1, 8)],
        *[(4, 0, 0, 8), (4, 1, 8, 8)],
        *[(5, 0, 0, 3), (5, 1, 3, 8), (5, 2, 11, 8)],
    ]


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [
        (None, prose(0, 3)),
        (1, None),
        (2, prose(1, 5000)),
        *[(3, prose(2, 4))] * 2,
    ]
    docs = with_colliding_columns(table(spark, rows), "length")
    assigned_df = assign_chunks_to_sequences(chunk_documents(docs, vocabulary, 64), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    actual = Counter()
    for chunk in assigned_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        ids = np.frombuffer(sequence.token_ids, "<u4")[chunk.offset :][: chunk.length]
        actual.update(
            (chunk.doc_id, pos, token)
            for pos, token in enumerate(ids.tolist(), chunk.start)
        )
    tokens = [
        (doc_id, enumerate([*tokenizer.encode(text or "").ids, 2]))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, pos, token) for doc_id, ids in tokens for pos, token in ids
    )


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    df = table(
        spark, [(n, 0, 7 if n % 2 else n % 20 + 1) for n in range(600)], PIECES_SCHEMA
    )
    chunks = with_colliding_columns(df, "offset", "number", "shard")
    assigned = assign_chunks_to_sequences(chunks, 20).collect()
    assert sorted(assigned) == sorted(
        assign_chunks_to_sequences(chunks.repartition(5), 20).collect()
    )
    assert (
        len(assigned) == 600
        and max(sequence_lengths(assigned)) <= 20
        and colliding_columns_preserved(assigned)
    )


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert assign_chunks_to_sequences(table(spark, [], PIECES_SCHEMA)).collect() == []
    with pytest.raises(OnemarkError, match="3 pieces"):
        assign_chunks_to_sequences(
            table(spark, [(1, 0, n) for n in (None, 0, 5, 11)], PIECES_SCHEMA), 10
        )


def test_sample_corpus_packing_is_near_optimal(spark, corpus, sample_texts, tokenizer):
    chunks = queries.packed_pieces(spark, corpus).collect()
    encodings = tokenizer.encode_batch(list(sample_texts.values()))
    ids = {
        doc_id: np.array([*e.ids, 2], "<u4")
        for doc_id, e in zip(sample_texts, encodings)
    }
    assert all(
        c.ids_crc32 == crc32(ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    lengths = sequence_lengths(chunks)
    total_tokens = sum(map(len, ids.values()))
    assert sum(lengths) == total_tokens and max(lengths) <= 1024
    lower_bound = max(
        ceil(total_tokens / 1024), sum(chunk.length > 512 for chunk in chunks)
    )
    assert len(lengths) <= 1.01 * lower_bound
