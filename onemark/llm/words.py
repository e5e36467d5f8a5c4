"""Word tokenization and shingle hashing for batches of texts.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
"""

from typing import NamedTuple

import numpy as np

from onemark.llm.arrays import (
    Ragged,
    expand_counts,
    splitmix64,
    sliding_uint64,
    lengths_to_offsets,
)

_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class WordSpans(NamedTuple):
    """Byte offset and size of each word. Text i contains words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def find_words(texts: Ragged) -> WordSpans:
    """Find the byte span of each word in a batch of texts."""
    data = texts.values
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(starts, ends - starts, np.searchsorted(starts, texts.offsets))


def word_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word. Hashes are stable across batches."""
    uint64_windows = sliding_uint64(data)

    def read_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return uint64_windows[starts] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)

    hashes = splitmix64(
        read_chunks(words.starts, words.sizes)
        + words.sizes.view(np.uint64) * _ODD_MULTIPLIER
    )
    long_words = np.flatnonzero(words.sizes > 8)
    rows, chunk_idx = expand_counts((words.sizes[long_words] - 1) // 8)
    word_idx = long_words[rows]
    offsets = 8 * (chunk_idx + 1)
    tail_chunks = read_chunks(
        words.starts[word_idx] + offsets, words.sizes[word_idx] - offsets
    )
    np.add.at(hashes, word_idx, splitmix64(tail_chunks + splitmix64(offsets)))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by its start position."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= _ODD_MULTIPLIER
        windows += hashes[step : step + count]
    return windows


def shingles(texts: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words. A shorter text yields one shingle of all its words."""
    words = find_words(texts)
    hashes = Ragged(word_hashes(texts.values, words), words.offsets)
    # Zero-pad after each text so that windows do not cross text boundaries.
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], width), 0)
    counts = np.maximum(hashes.lengths - width + 1, 1)
    text_idx, shingle_idx = expand_counts(counts)
    starts = hashes.offsets[text_idx] + width * text_idx + shingle_idx
    return Ragged(window_hashes(padded, width)[starts], lengths_to_offsets(counts))
