"""Byte-level BPE encoding and decoding as column functions that require no shuffle.

Each word is stored as two contiguous arrays: its tokens and the merge rank of each adjacent pair.
Each step merges the lowest-ranked pair and updates the neighbouring ranks. Distinct words in a
batch that have the same token count are stacked into a matrix so the steps can be vectorized.

Token ids are serialized as little-endian uint32 binary, the format training loaders memory-map.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from onemark.llm.arrays import (
    Ragged,
    batch_udf,
    to_ragged_bytes,
    expand_counts,
    lengths_to_offsets,
    run_starts,
)
from onemark.llm.pretokens import PreTokenizer
from onemark.llm.vocabulary import NO_MERGE, Vocabulary

TOKEN = np.dtype("<u4")
# One merge per step is quadratic in word length, so longer words merge multiple pairs per step.
SHORT_WORD_BYTES = 512
# Words are deduplicated within each batch slice, so larger slices repeat fewer merges.
ENCODING_BYTES = 2 << 20


class Codec:
    """BPE encoder and decoder for Arrow batches, for tasks that process the token ids further."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool = True):
        self._vocabulary = vocabulary
        self._cutter = PreTokenizer(vocabulary.special_tokens if match_special else ())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, running BPE once per distinct word in the batch."""
        data = to_ragged_bytes(_sanitize_utf8(texts))
        word_offsets, special_starts = self._cutter.cut(data)
        words = Ragged(data.values, word_offsets).to_binary().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.intp)
        special_ids = {
            code: self._vocabulary.special_tokens[words.dictionary[code].as_py()]
            for code in np.unique(codes[np.searchsorted(word_offsets, special_starts)])
        }
        tokens = _merge_words(
            to_ragged_bytes(words.dictionary), special_ids, self._vocabulary
        ).take(codes)
        text_offsets = tokens.offsets[np.searchsorted(word_offsets, data.offsets)]
        return Ragged(tokens.values, text_offsets).to_binary()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        tokens = unpack_token_ids(token_ids)
        token_bytes = self._vocabulary.spellings
        unknown_idx = np.flatnonzero(tokens.values >= len(token_bytes.offsets) - 1)
        decoded = token_bytes.take(
            np.delete(tokens.values, unknown_idx).astype(np.intp)
        )
        row_offsets = tokens.offsets - np.searchsorted(unknown_idx, tokens.offsets)
        return _sanitize_utf8(
            Ragged(decoded.values, decoded.offsets[row_offsets]).to_binary()
        )


def encode(
    text: Column | str, vocabulary: Vocabulary, match_special: bool = True
) -> Column:
    """Encode a text column as token ids without adding tokens. Null or empty text yields no ids.

    Special tokens in the text are mapped to their ids unless `match_special` is false.
    Invalid UTF-8 bytes are encoded as U+FFFD. There is no limit on text or word length.
    Duplicate rows get identical ids, empty input stays empty, and no other column is read.
    """
    return batch_udf(Codec(vocabulary, match_special).encode, "binary", ENCODING_BYTES)(
        text
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null input yields an empty string.

    Unknown ids are skipped, and truncated UTF-8 sequences become U+FFFD.
    """
    return batch_udf(Codec(vocabulary).decode, "string")(token_ids)


def token_count(token_ids: Column | str) -> Column:
    """Return the number of tokens in an encoded text."""
    return (F.length(token_ids) / TOKEN.itemsize).cast("long")


def unpack_token_ids(token_ids: pa.Array) -> Ragged:
    """Unpack a batch of encoded texts into a ragged array of token ids."""
    data = to_ragged_bytes(token_ids)
    return Ragged(data.values.view(TOKEN), data.offsets // TOKEN.itemsize)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.large_binary())
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        repaired = [(text or b"").decode(errors="replace") for text in raw.tolist()]
        return pa.array(repaired, pa.large_string())


def _merge_words(
    words: Ragged, special_ids: dict[int, int], vocabulary: Vocabulary
) -> Ragged:
    """Apply BPE merges to each word. `special_ids` maps word indices to special token ids."""
    byte_tokens = vocabulary.byte_tokens[words.values]
    lengths = words.lengths
    lengths[list(special_ids)] = 0
    encoded = [
        ([word_idx], np.array([[token]])) for word_idx, token in special_ids.items()
    ]
    order = np.argsort(lengths, kind="stable")
    short_words = {}
    for start, end in pairwise([*run_starts(lengths[order]), len(lengths)]):
        word_indices, length = order[start:end], lengths[order[start]]
        matrix = byte_tokens[words.offsets[word_indices, None] + np.arange(length)]
        if length > SHORT_WORD_BYTES:
            merged = (_merge_long_word(row, vocabulary) for row in matrix)
            encoded += [
                ([word_idx], tokens[None])
                for word_idx, tokens in zip(word_indices, merged)
            ]
        elif length:
            short_words[length] = word_indices, matrix
    encoded += _merge_short_words(short_words, vocabulary)

    for word_indices, matrix in encoded:
        lengths[word_indices] = matrix.shape[1]
    tokens = Ragged(np.empty(lengths.sum(), TOKEN), lengths_to_offsets(lengths))
    for word_indices, matrix in encoded:
        tokens.values[
            tokens.offsets[word_indices, None] + np.arange(matrix.shape[1])
        ] = matrix
    return tokens


def _merge_short_words(
    words_by_length: dict[int, tuple[np.ndarray, np.ndarray]], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, tokens) batches. Each merge moves a word to the next shorter bucket."""
    pending = defaultdict(list)
    for length, (word_indices, tokens) in words_by_length.items():
        pending[length].append(
            (word_indices, tokens, vocabulary.ranks(tokens[:, :-1], tokens[:, 1:]))
        )
    while pending:
        length = max(pending)
        word_indices, tokens, ranks = map(np.concatenate, zip(*pending.pop(length)))
        if length == 1:
            yield word_indices, tokens
            continue
        boundary = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(ranks)), boundary] != NO_MERGE
        yield word_indices[~can_merge], tokens[~can_merge]
        if can_merge.any():
            merged = _delete_boundary(
                tokens[can_merge], ranks[can_merge], boundary[can_merge], vocabulary
            )
            pending[length - 1].append((word_indices[can_merge], *merged))


def _delete_boundary(
    tokens: np.ndarray, ranks: np.ndarray, boundary: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the token pair at `boundary` in each row and update the adjacent merge ranks."""
    num_rows, width = ranks.shape
    rows = np.arange(num_rows)
    merge_idx = rows * width + boundary
    merged = vocabulary.merged_tokens[ranks.ravel()[merge_idx]]
    tokens = np.delete(tokens, merge_idx + rows + 1)
    ranks = np.delete(ranks, merge_idx)
    tokens[merge_idx] = merged
    for has_neighbour, offset in ((boundary > 0, -1), (boundary < width - 1, 0)):
        left = merge_idx[has_neighbour] + offset
        ranks[left - rows[has_neighbour]] = vocabulary.ranks(
            tokens[left], tokens[left + 1]
        )
    return tokens.reshape(num_rows, width), ranks.reshape(num_rows, width - 1)


def _merge_long_word(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge all lowest-ranked pairs per step. This is safe as no merge creates a lower rank."""
    ranks = vocabulary.ranks(tokens[:-1], tokens[1:])
    while (min_rank := ranks.min(initial=NO_MERGE)) != NO_MERGE:
        merge_idx = np.flatnonzero(ranks == min_rank)
        # When pairs overlap, as in "aaaa", merge every other pair starting from the left.
        run_lengths = np.diff(
            run_starts(merge_idx - np.arange(len(merge_idx))), append=len(merge_idx)
        )
        merge_idx = merge_idx[expand_counts(run_lengths)[1] % 2 == 0]
        tokens = np.delete(tokens, merge_idx + 1)
        ranks = np.delete(ranks, merge_idx)
        merge_idx -= np.arange(len(merge_idx))
        tokens[merge_idx] = vocabulary.merged_tokens[min_rank]
        stale_idx = np.concatenate(
            [merge_idx[merge_idx > 0] - 1, merge_idx[merge_idx < len(ranks)]]
        )
        ranks[stale_idx] = vocabulary.ranks(tokens[stale_idx], tokens[stale_idx + 1])
    return tokens
