import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onemark.llm import queries
from onemark.llm.term_index import SparseRows, TermIndex
from onemark.llm.tf_idf import tokenize_words
from onemark.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from onemark.sources.register import read_table
from tests.llm import brute_force
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = "grumbolt snarvish"


def sparse(matrix):
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    rows, terms = np.nonzero(unit)
    return unit, SparseRows(
        terms, unit[rows, terms], np.searchsorted(rows, range(len(unit) + 1))
    )


def train_and_score(spark, docs, labels, training=TrainingConfig()):
    docs = with_colliding_columns(
        table(spark, docs), "id", "lot", "number", "label", "score", "toxic"
    )
    model = train_toxicity(
        docs,
        with_colliding_columns(table(spark, labels, LABELS_SCHEMA), "text"),
        training,
    )
    return score_toxicity(docs, model).collect(), model


@pytest.fixture
def labelled():
    """Sixty documents, of which every third is insulting, and their labels."""
    docs = [(n, f"{prose(n, 30)} {'' if n % 3 else INSULTS}") for n in range(60)]
    return docs, [(n, int(n % 3 == 0)) for n in range(60)]


@settings(max_examples=100)
@given(st.integers(0, 200), st.integers(1, 12), st.integers(1, 9), st.integers(0, 12))
def test_the_index_finds_the_exact_neighbours_with_ties(
    monkeypatch, size, terms, k, frequent
):
    limits = {
        "_FREQUENT_TERMS": frequent,
        "_QUERIES_AT_ONCE": 32,
        "_ENTRIES_AT_ONCE": 50,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"onemark.llm.term_index.{name}", limit)
    generator = np.random.default_rng(size)
    (examples, indexed), (wanted, asked) = (
        sparse(generator.integers(-3, 3, (n, terms)).clip(min=0)) for n in (size, 70)
    )
    found = TermIndex(indexed, terms, k, block_rows=8).search(asked)
    assert list(zip(*found)) == [
        (query, n, pytest.approx(cosines[n]))
        for query, cosines in enumerate((wanted @ examples.T).round(10))
        for n in np.argsort(-cosines, kind="stable")[:k]
        if cosines[n]
    ]


@pytest.mark.parametrize("block_rows", [15, 16, 100, 1024])
def test_neighbours_that_share_a_heat_are_all_found(block_rows):
    generator = np.random.default_rng(block_rows)
    matrix = generator.random((3000, 200)) * (
        generator.random((3000, 200)) < 1 / np.arange(1, 201)
    )
    unit, rows = sparse(matrix)
    found = TermIndex(rows, 200, 16, block_rows).search(rows.take(np.arange(300)))
    nearest = np.argsort(-(unit[:300] @ unit.T).round(12), kind="stable")[:, :16]
    assert found.examples.tolist() == nearest.ravel().tolist()


def test_cosines_that_single_precision_cannot_tell_apart_are_put_in_order():
    _, examples = sparse(np.column_stack([1 + 1e-9 * np.arange(50), np.ones(50)]))
    found = TermIndex(examples, 2, 3, block_rows=8).search(sparse(np.eye(2))[1])
    assert found.examples.tolist() == [49, 48, 47, 0, 1, 2]


def test_blocks_whose_bound_is_too_low_and_surplus_copies_are_not_read():
    generator = np.random.default_rng(1)
    matrix = generator.random((6400, 40)) * (generator.random((6400, 40)) < 0.1)
    matrix[np.arange(6400), np.arange(6400) % 40] = 10
    matrix[::3] = np.eye(40)[0]
    index = TermIndex(sparse(matrix)[1], 40, 5, block_rows=64)
    index.search(sparse(matrix[:90])[1])
    assert index.blocks_scored < 0.05 * 90 * 100


def test_words_are_lower_cased_runs_of_letters_and_digits():
    texts = pa.array(["skipped", " ¡Ñu! «R2-D2» x_y ", None, "", "...", "éh"])[1:]
    owners, found = tokenize_words(texts)
    assert found.tolist() == ["ñu", "r2", "d2", "x", "y", "éh"]
    assert owners.tolist() == [0, 0, 0, 0, 0, 4]


def test_without_selection_the_evidence_is_the_plain_tf_idf_neighbours(spark):
    generator = random.Random(1)
    vocabulary = words(1, 150)
    frequencies = [1 / n for n in range(1, 151)]
    texts = [
        " ".join(generator.choices(vocabulary, frequencies, k=40)) for _ in range(400)
    ]
    labels = [(n, n % 2) for n in range(300)]
    rows, _ = train_and_score(
        spark, enumerate(texts), labels, TrainingConfig(neighbours=7, min_evidence=0)
    )
    vectors = brute_force.tf_idf_vectors(texts)
    for row in rows:
        own = vectors[row.doc_id]
        cosines = [
            sum(own[word] * other.get(word, 0) for word in own)
            for other in vectors[:300]
        ]
        nearest = sorted(range(300), key=lambda n: -cosines[n])[:7]
        assert row.evidence == [(n, pytest.approx(cosines[n]), n % 2) for n in nearest]


def test_odd_rows(spark, labelled):
    docs, labels = labelled
    long_text = prose(99, 300_000) + f" {INSULTS.upper()}!" * 8
    docs += [
        (70, None),
        (71, ""),
        (72, "?!"),
        (73, long_text),
        (None, INSULTS),
        *[docs[1]] * 40,
    ]
    labels += [(70, 0), (71, None), (73, 7), (None, 0), (404, 1), labels[0]]
    rows, model = train_and_score(spark, docs, labels)
    assert (
        len(rows) == len(docs)
        and colliding_columns_preserved(rows)
        and len(model.examples.ids) == 61
    )
    assert {row.doc_id for row in rows if row.predicted} == {*range(0, 60, 3), 73, None}
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    lowest = min(row.score for row in rows)
    assert all(
        (r.score, r.evidence) == (lowest, []) for r in rows if r.doc_id in (70, 71, 72)
    )


def test_empty_tables_and_one_sided_labels(spark, labelled):
    docs, labels = labelled
    assert train_and_score(spark, [], labels)[0] == []
    assert {row.score for row in train_and_score(spark, docs, [])[0]} == {0.5}
    assert (
        max(
            row.score
            for row in train_and_score(spark, docs, [(n, 0) for n in range(60)])[0]
        )
        < 0.05
    )


def test_the_bounds_limit_the_model_but_every_document_is_scored(spark, labelled):
    training = TrainingConfig(min_evidence=0, max_examples=25, max_postings=100)
    rows, model = train_and_score(spark, *labelled, training)
    assert len(rows) == 60 and len(model.examples.ids) == 25
    assert set(INSULTS.split()) < set(model.examples.weights.words.tolist())
    assert len(model.examples.weights.words) < 100


def test_held_out_scores_are_accurate_and_calibrated(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    held_out = queries.toxicity_scores(spark, folder).where("held_out")
    judged = held_out.join(read_table(spark, folder, "labels"), "doc_id")
    scores, predicted, toxic = np.array(
        judged.select("score", "predicted", "toxic").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.8 and toxic[predicted == 1].mean() > 0.95
    bins = (scores * 10).astype(int)
    assert np.abs(np.bincount(bins, scores - toxic)).sum() / len(scores) < 0.02


def test_held_out_labels_change_no_score(spark, corpus, tmp_path):
    before = queries.toxicity_scores(spark, corpus)
    labels = read_table(spark, corpus, "labels").join(
        before.select("doc_id", "held_out"), "doc_id"
    )
    flipped = labels.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(F.col("held_out").cast("int"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, corpus, "documents").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    after = queries.toxicity_scores(spark, str(tmp_path))
    assert sorted(after.collect()) == sorted(before.collect())
