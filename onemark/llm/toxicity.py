"""Toxicity scoring with a weighted k-nearest-neighbour classifier.

Neighbours are retrieved from a `TermIndex` by exact cosine similarity of TF-IDF vectors. With the
full vocabulary, the nearest texts would mostly be those on the same topic. So, as is usual for this
classifier (Yang and Pedersen, 1997), feature selection keeps only words associated with the label,
and each word's IDF is boosted by the strength of that association. Votes are weighted by
similarity, and the toxic vote share is calibrated by Platt scaling on leave-one-out predictions for
the training examples.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from onemark.llm.arrays import (
    batch_udf,
    lengths_to_offsets,
    slice_by_bytes,
    make_struct_array,
)
from onemark.llm.frames import with_fields
from onemark.llm.models import collect_as_arrow, broadcast_model
from onemark.llm.term_index import SparseRows, TermIndex
from onemark.llm.tf_idf import (
    SLICE_BYTES,
    TermWeights,
    inverse_document_frequencies,
    tokenize_words,
)
from onemark.operators.joins import skew_join
from onemark.sources.workspace import materialize

# Batch sizes that amortize each index scan: bytes of text for scoring, rows for calibration.
_POLL_BYTES, _POLL_ROWS = 1 << 23, 2048
_NEWTON_STEPS = 50
_RIDGE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The three `max_*` limits bound all collected and broadcast data.

    Attributes:
        neighbours: Number of nearest examples that vote on a text.
        min_evidence: Minimum likelihood-ratio statistic for a word to enter the vocabulary. The
            default corresponds to p = 0.001. Set to 0 to disable feature selection and boosting.
        max_examples: Maximum number of distinct labelled texts, sampled by text hash.
        max_terms: Maximum vocabulary size. Words with the highest statistic are kept.
        max_postings: Maximum total number of postings for vocabulary words across the examples.
    """

    neighbours: int = 15
    min_evidence: float = 10.83
    max_examples: int = 50_000
    max_terms: int = 50_000
    max_postings: int = 4_000_000


@dataclass(frozen=True, eq=False)
class ExampleIndex:
    """Indexed training examples with their `ids` and mean `labels`. `voters` is the k of k-NN."""

    weights: TermWeights
    index: TermIndex
    ids: pa.Array
    labels: np.ndarray
    voters: int

    def poll(
        self, vectors: SparseRows, excluded: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxic vote share and neighbours, ignoring its `excluded` example.

        Votes are weighted by cosine similarity. One non-toxic vote of weight 1 is added as
        smoothing, so that a few distant neighbours cannot flag a text as toxic.
        """
        matches = self.index.search(vectors)
        if excluded is not None:
            matches = matches.where(matches.examples != excluded[matches.queries])
        queries, examples, cosines = matches.nearest(self.voters)
        toxic_votes = np.bincount(
            queries, cosines * self.labels[examples], vectors.size
        )
        neighbours = make_struct_array(
            example=self.ids.take(examples), cosine=cosines, label=self.labels[examples]
        )
        evidence = pa.ListArray.from_arrays(
            np.searchsorted(queries, range(vectors.size + 1)), neighbours
        )
        return toxic_votes / (np.bincount(queries, cosines, vectors.size) + 1), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """An `ExampleIndex` and the logistic coefficients that map vote shares to probabilities."""

    examples: ExampleIndex
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 1 or 0. Document frequencies are computed over all `docs`.

    Other label values, null ids, labels with no matching document and extra columns are ignored.
    Null text is treated as empty. Duplicate texts and rows are merged into one example with the
    minimum id and mean label. With no training examples, every score is 0.5.
    """
    texts = docs.select(id_column, _sanitize_text(text_column)).toDF("id", "text")
    doc_labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "label"
    )
    sample = _sample_labelled_texts(
        texts, doc_labels.where(F.col("label").isin(0, 1)), config.max_examples
    )
    words, boosts = _select_discriminative_words(sample, config)
    weights = TermWeights(
        words, inverse_document_frequencies(texts, words) * np.append(boosts, 1)
    )
    examples = _build_index(sample, weights, config.neighbours)
    return ToxicityModel(examples, *_calibrate(docs.sparkSession, examples))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`, else 0) and `evidence` columns.

    `evidence` lists the neighbours, nearest first, each with its `example` id, `cosine` and
    `label`. Ties are broken by text hash. Scores depend only on the text, so duplicate rows get the
    same score. Texts are not truncated, and out-of-vocabulary words dilute the term weights only
    logarithmically. Texts that are null, empty or contain no words have no neighbours and get the
    lowest score. Empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    broadcast = broadcast_model(docs.sparkSession, model.examples)
    slope, intercept = model.slope, model.intercept

    def score_batch(texts: pa.Array) -> pa.Array:
        weights = broadcast.value.weights
        votes, evidence = broadcast.value.poll(weights.vectors(weights.counts(texts)))
        scores = _sigmoid(slope * votes + intercept)
        predicted = (scores >= threshold).astype(np.int32)
        return make_struct_array(score=scores, predicted=predicted, evidence=evidence)

    id_type = from_arrow_type(model.examples.ids.type).simpleString()
    neighbour_type = f"struct<example: {id_type}, cosine: double, label: double>"
    score_udf = batch_udf(
        score_batch,
        f"score double, predicted int, evidence array<{neighbour_type}>",
        _POLL_BYTES,
    )
    return with_fields(docs, score_udf(_sanitize_text(text_column)))


def _sanitize_text(text_column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(text_column, F.lit("")))


def _sample_labelled_texts(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample and number up to `size` distinct labelled texts. Only sampled texts are shuffled."""
    hashed = texts.withColumn("lot", F.xxhash64("text"))
    labels = labels.groupBy("id").agg(F.avg("label").alias("label"))
    labelled = skew_join(hashed.select("id", "lot"), labels, "id")
    sampled_keys = (
        labelled.groupBy("lot")
        .agg(F.min("id").alias("id"), F.round(F.avg("label"), 6).alias("label"))
        .orderBy("lot")
        .limit(size)
        # orderBy followed by limit leaves a single partition, so the ids are consecutive.
        .withColumn("number", F.monotonically_increasing_id())
    )
    sample = hashed.join(F.broadcast(materialize(sampled_keys, "drawn")), ["lot", "id"])
    return materialize(sample.dropDuplicates(["number"]).drop("lot"), "examples")


def _select_discriminative_words(
    sample: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the words most associated with the label by Dunning's test, and their IDF boosts."""
    num_docs, num_toxic = sample.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    doc_freq = F.col("holders")
    toxic_doc_freq = F.col("toxic_holders")

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (hits, trials - hits)
        )

    alt_log_likelihood = log_likelihood(toxic_doc_freq, doc_freq)
    alt_log_likelihood += log_likelihood(
        num_toxic - toxic_doc_freq, num_docs - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_docs))
    )
    top_words = (
        sample.select("text", "label")
        .mapInArrow(
            _count_document_frequencies,
            "word string, holders long, toxic_holders double",
        )
        .groupBy("word")
        .agg(
            F.sum(doc_freq).alias("holders"),
            F.sum(toxic_doc_freq).alias("toxic_holders"),
        )
        # Round so that task completion order cannot affect which words are selected.
        .withColumn("evidence", F.round(g_statistic, 6))
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "word")
        .limit(config.max_terms)
        .toArrow()
    )
    top_words = top_words.slice(
        0, (top_words["holders"].to_numpy().cumsum() <= config.max_postings).sum()
    )
    boosts = np.ones(len(top_words))
    if config.min_evidence:
        boosts = np.log1p(top_words["evidence"].to_numpy()) / np.log1p(
            config.min_evidence
        )
    return top_words["word"].combine_chunks().cast(pa.large_string()), boosts


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document frequency for every slice of examples."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], 4 * SLICE_BYTES):
            row_ids, words = tokenize_words(batch["text"][rows])
            encoded = words.dictionary_encode()
            num_rows = rows.stop - rows.start
            pairs = np.unique(
                encoded.indices.to_numpy().astype(np.int64) * num_rows + row_ids
            )
            word_ids, pair_rows = np.divmod(pairs, num_rows)
            toxic_counts = np.bincount(
                word_ids, batch["label"][rows].to_numpy()[pair_rows]
            ).astype(float)
            columns = [
                encoded.dictionary.cast(pa.string()),
                np.bincount(word_ids),
                toxic_counts,
            ]
            yield pa.record_batch(columns, ["word", "holders", "toxic_holders"])


def _build_index(
    sample: DataFrame, weights: TermWeights, num_neighbours: int
) -> ExampleIndex:
    def to_term_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, counts, offsets = weights.counts(batch["text"])
        entries = pa.ListArray.from_arrays(
            offsets, make_struct_array(term=terms, count=counts)
        )
        return batch.drop_columns("text").append_column("entries", entries)

    table = collect_as_arrow(
        sample.select("number", "id", "label", "text"), to_term_counts
    )
    _, ids, labels, entries = (
        column.combine_chunks() for column in table.sort_by("number")
    )
    terms, counts = (field.to_numpy() for field in entries.flatten().flatten())
    offsets = lengths_to_offsets(entries.value_lengths().to_numpy())
    vectors = weights.vectors(SparseRows(terms, counts, offsets))
    # Retrieve one extra neighbour, since leave-one-out calibration excludes the example itself.
    index = TermIndex(vectors, len(weights.factors), num_neighbours + 1)
    return ExampleIndex(weights, index, ids, labels.to_numpy(), num_neighbours)


def _calibrate(spark: SparkSession, examples: ExampleIndex) -> tuple[float, float]:
    """Fit Platt scaling to leave-one-out vote shares, reusing the vectors stored in the index."""
    broadcast = broadcast_model(spark, examples)
    num_examples = len(examples.labels)

    @F.arrow_udf("double")
    def leave_one_out_vote(indices: pa.Array) -> pa.Array:
        held_out = indices.to_numpy()
        return pa.array(
            broadcast.value.poll(
                broadcast.value.index.examples.take(held_out), held_out
            )[0]
        )

    indices = spark.range(num_examples, numPartitions=num_examples // _POLL_ROWS + 1)
    votes = (
        indices.withColumn("vote", leave_one_out_vote("id"))
        .toArrow()
        .sort_by("id")["vote"]
    )
    broadcast.unpersist()
    return _fit_logistic(votes.to_numpy(), examples.labels)


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to Platt's smoothed targets using Newton's method.

    Falls back to an intercept-only fit if the slope is negative.
    """
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = labels * (num_toxic + 1) / (num_toxic + 2) + (1 - labels) / (
        num_clean + 2
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefs)
        hessian = (features.T * (scores * (1 - scores))) @ features + _RIDGE * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, features.T @ (scores - targets) + _RIDGE * coefs
        )
    return _fit_logistic(0 * votes, labels) if coefs[0] < 0 else tuple(coefs.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
