"""Convert texts to L2-normalized TF-IDF vectors.

A word is a lower-cased sequence of letters, marks and digits. Each vocabulary word is a term, and
all other words map to a single out-of-vocabulary (OOV) term.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from onemark.llm.arrays import Ragged, to_ragged_bytes, slice_by_bytes
from onemark.llm.term_index import SparseRows

# Large enough to amortize the cost of hashing the vocabulary once per slice.
SLICE_BYTES = 1 << 21

_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class TermWeights:
    """Vocabulary `words` and per-term weighting `factors`. The last factor is for the OOV term."""

    words: pa.Array
    factors: np.ndarray

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each text. A text with no words gives an empty row."""
        chunks = [np.zeros((3, 0), np.int32)]
        for rows in slice_by_bytes(texts, SLICE_BYTES):
            row_ids, terms, counts = count_terms(texts[rows], self.words)
            chunks.append(np.array([row_ids + rows.start, terms, counts], np.int32))
        row_ids, terms, counts = np.hstack(chunks)
        return SparseRows(
            terms, counts, np.searchsorted(row_ids, np.arange(len(texts) + 1))
        )

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Weight each term by factor * (1 + ln(count)) and L2-normalize each row."""
        weights = (1 + np.log(counts.weights)) * self.factors[counts.terms]
        norms = np.sqrt(np.bincount(counts.owners, weights * weights))
        return counts._replace(weights=weights / norms[counts.owners])


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words, returning parallel arrays of row indices and words in input order."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = to_ragged_bytes(lowered)
    normalized = Ragged(
        np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8),
        offsets,
    )
    tokens = pc.ascii_split_whitespace(normalized.to_binary().view(pa.large_string()))
    non_empty = pc.not_equal(pc.binary_length(tokens.values), 0)
    return pc.list_parent_indices(tokens).filter(
        non_empty
    ).to_numpy(), tokens.values.filter(non_empty)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices, term ids and counts, sorted by row and term."""
    row_ids, words = tokenize_words(texts)
    terms = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    pairs, counts = np.unique(
        row_ids * (len(vocabulary) + 1) + terms, return_counts=True
    )
    return *np.divmod(pairs, len(vocabulary) + 1), counts


def inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over `text`: 1 + ln((1 + rows) / (1 + rows with the term))."""
    num_terms = len(vocabulary) + 1

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's document frequencies, with its total row count as an extra term."""
        counts = np.zeros(num_terms + 1, np.int64)
        for batch in batches:
            counts[num_terms] += len(batch)
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES):
                _, terms, _ = count_terms(batch["text"][rows], vocabulary)
                counts[:num_terms] += np.bincount(terms, minlength=num_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    grouped = (
        texts.select("text")
        .mapInArrow(count_doc_freqs, "term long, texts long")
        .groupBy("term")
    )
    counts = np.zeros(num_terms + 1)
    for term, total in grouped.sum("texts").collect():
        counts[term] = total
    return 1 + np.log((1 + counts[num_terms]) / (1 + counts[:num_terms]))
