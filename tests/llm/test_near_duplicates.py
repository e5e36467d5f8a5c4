import random
from collections import Counter

import numpy as np
import pytest

from onemark.llm import queries
from onemark.llm.arrays import Ragged, splitmix64
from onemark.llm.darts import dart_signatures
from onemark.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from onemark.llm.similarity import Similarity
from tests.llm import brute_force
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
    words,
)

EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n")],
    *[(4, "two words"), (4, "two words"), (None, "Two\nwords")],
    *[(4, prose(1, 30)), (None, prose(2, 30))],
    *[(6, prose(3, 60_000)), (5, prose(3, 59_000))],
]


def get_class_ids(spark, texts, **options):
    rows = label_near_duplicates(table(spark, texts.items()), **options).collect()
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (5, 0.01), (40, 1.0), (40, 500.0), (5000, 3.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    a, b = scale * (np.random.default_rng(size).random((2, size)) + 0.05)
    elements = Ragged(
        np.tile(splitmix64(np.arange(size)), 2), np.array([0, size, 2 * size])
    )
    signature_a, signature_b = dart_signatures(elements, np.concatenate([a, b]), 4096)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    elements = Ragged(splitmix64(np.arange(900)), np.arange(0, 901, 9))
    batched = dart_signatures(elements, np.ones(900), 160)
    unbatched = [
        dart_signatures(elements.take(np.array([n])), np.ones(9), 160)[0]
        for n in range(100)
    ]
    assert (batched == unbatched).all()


def test_similarity_threshold_is_inclusive_and_exact(spark):
    texts = {}
    for n in range(0, 80, 2):
        original = words(n, 104)
        texts |= {
            n: " ".join(original),
            n + 1: " ".join(original[: 84 if n % 4 else 83]),
        }
    assert get_class_ids(spark, texts) == {n: n - 1 if n % 4 == 3 else n for n in texts}


def test_relaxed_similarity_detects_copies_with_five_percent_of_words_changed(spark):
    rng, texts = random.Random(1), {}
    for n in range(0, 200, 2):
        original, edits = words(n, 200), dict(
            zip(rng.sample(range(200), 10), words(-1, 10))
        )
        copy = [edits.get(position, word) for position, word in enumerate(original)]
        texts |= {n: " ".join(original), n + 1: " ".join(copy)}
    relaxed = Similarity(shingle_words=3, threshold=0.65, bands=40, rows=4)
    assert get_class_ids(spark, texts, similarity=relaxed) == {
        n: n - n % 2 for n in texts
    }


def test_shingles_are_weighted_by_frequency(spark):
    phrase = " ".join(words(1, 6)) + " "
    assert get_class_ids(spark, {1: phrase * 3, 2: phrase * 30, 3: phrase * 33}) == {
        1: 1,
        2: 2,
        3: 2,
    }


@pytest.mark.parametrize("block_load", [8000, 400_000])
def test_transitive_chains_and_clusters_near_threshold_match_brute_force(
    spark, block_load
):
    rng = random.Random(1)
    chain_words = words(1, 400)
    base_words = words(2, 150)
    texts = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    for n in range(150):
        edits = dict(zip(rng.sample(range(150), rng.randint(2, 5)), words(n + 3, 5)))
        texts.append(
            [edits.get(position, word) for position, word in enumerate(base_words)]
        )
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    expected = brute_force.near_duplicate_classes(texts)
    assert 10 < len(set(expected.values())) < 150
    assert get_class_ids(spark, texts, block_load=block_load) == expected


def test_handles_edge_cases_and_column_collisions(spark):
    rows = label_near_duplicates(
        with_colliding_columns(table(spark, EDGE_CASE_ROWS), "class_id")
    ).collect()
    assert Counter(
        (row.doc_id, row.class_id, row.class_size) for row in rows
    ) == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 3), (4, 4, 3), (None, 4, 3)]
        + [(4, 4, 1), (None, None, 1), (6, 5, 2), (5, 5, 2)]
    )
    assert colliding_columns_preserved(rows)
    assert get_class_ids(spark, {}) == {}


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    docs = with_colliding_columns(table(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[n] for n in (0, 3, 6, 7, 9)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_sample_corpus_matches_brute_force(spark, corpus, sample_texts):
    rows = queries.near_duplicate_classes(spark, corpus).collect()
    assert {r.doc_id: r.class_id for r in rows} == brute_force.near_duplicate_classes(
        sample_texts
    )


def test_supports_string_ids(spark):
    rows = [
        ("urn:b", prose(1, 200)),
        ("urn:a", prose(1, 198)),
        ("urn:c", prose(1, 198)),
    ]
    docs = table(spark, [*rows, ("urn:d", prose(2, 9))], "record string, text string")
    deduplicated_rows = drop_near_duplicates(docs, id_column="record").collect()
    assert sorted(row.record for row in deduplicated_rows) == ["urn:a", "urn:d"]
