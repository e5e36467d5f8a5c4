"""Minimizer sampling of the suffixes to sort when finding repeated windows in a corpus.

A window's anchor is the start of its lowest-ranked n-gram (a minimizer; Roberts et al., 2004).
The rank depends only on the n-gram's bytes, so identical windows are anchored at the same offset
and their suffixes share a prefix there. Consecutive windows usually share an anchor: for 200-byte
windows, only about one suffix in 90 is sampled, and no repeat is missed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.llm.arrays import (
    Ragged,
    batch_udf,
    to_ragged_bytes,
    splitmix64,
    sliding_uint64,
    run_starts,
)

MAX_COMMON_GRAMS = 1_000_000
# To find common n-grams, sample this fraction of the texts or this many bytes, whichever is larger.
_SAMPLE_SHARE, _SAMPLE_BYTES = 1e-4, 1 << 20
_COMMON_GRAM_MIN_DOCS = 4

_GRAM_BYTES = 24
_FINGERPRINT_BITS = 40
_CHUNK = 1 << 15


class Anchors(NamedTuple):
    """Anchor byte offsets and the byte range covered by each anchor's windows."""

    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def gram_size(window_size: int) -> int:
    """Return the n-gram length: the bytes from an anchor onward that all its windows contain."""
    return min(_GRAM_BYTES, (window_size + 1) // 2)


def anchors_per_byte(window_size: int) -> float:
    """Return the minimizer density: the expected fraction of positions that are anchors."""
    return 2 / (window_size - gram_size(window_size) + 2)


def find_common_grams(
    texts: DataFrame, total_bytes: int, window_size: int
) -> np.ndarray:
    """Return fingerprints of up to `MAX_COMMON_GRAMS` n-grams with high document frequency.

    These are ranked last, so distinct windows around a common line get other anchors and are
    distributed across tasks. This only reduces skew: any ranking finds the same repeats.
    """

    def get_distinct_fingerprints(batch: pa.Array) -> pa.Array:
        data = to_ragged_bytes(batch)
        hashes = _gram_hashes(data.values, gram_size(window_size)).view(np.int64)
        mask = (1 << _FINGERPRINT_BITS) - 1
        keys = np.sort(data.owners << _FINGERPRINT_BITS | hashes & mask)
        keys = keys[run_starts(keys)]
        offsets = np.searchsorted(keys, np.arange(len(batch) + 1) << _FINGERPRINT_BITS)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys & mask)

    fraction = max(_SAMPLE_SHARE, _SAMPLE_BYTES / max(total_bytes, _SAMPLE_BYTES))
    grams = texts.sample(fraction, seed=0).select(
        batch_udf(get_distinct_fingerprints, "array<long>")("text")
    )
    doc_counts = (
        grams.toDF("grams")
        .select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
    )
    common_grams = doc_counts.where(F.col("count") >= _COMMON_GRAM_MIN_DOCS).orderBy(
        F.desc("count"), "gram"
    )
    return common_grams.limit(MAX_COMMON_GRAMS).toArrow()["gram"].to_numpy()


class AnchorFinder:
    """Finds minimizer anchors in batches of texts."""

    def __init__(self, window_size: int, common_grams: np.ndarray):
        self._window = window_size
        self._gram = gram_size(window_size)
        self._common = np.zeros(8 << len(common_grams).bit_length(), bool)
        self._common[common_grams % len(self._common)] = True

    def find(self, texts: Ragged) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        window_size = self._window
        num_windows = max(len(texts.values) - self._window + 1, 0)
        positions = np.empty(num_windows, np.int32)
        for offset in range(0, num_windows, _CHUNK):
            chunk = texts.values[offset : offset + _CHUNK + window_size - 1]
            positions[offset : offset + _CHUNK] = self._choose(chunk) + offset
        for end in texts.offsets[1:-1].tolist():
            positions[max(end - window_size + 1, 0) : end] = -1
        starts = run_starts(positions)
        ends = np.append(starts, num_windows)[1:] + window_size - 1
        is_valid = positions[starts] >= 0
        return Anchors(positions[starts][is_valid], starts[is_valid], ends[is_valid])

    def _choose(self, data: np.ndarray) -> np.ndarray:
        """Return the position of each window's lowest-ranked n-gram, leftmost on ties."""
        hashes = _gram_hashes(data, self._gram)[: len(data) - self._gram + 1]
        # Bit layout, high to low: common n-gram flag (1), hash (31), position (32).
        ranks = hashes >> 33 << 32 | np.arange(len(hashes), dtype=np.uint64)
        ranks[
            self._common[hashes.view(np.int64) & (len(self._common) - 1)]
        ] |= np.uint64(1 << 63)
        span = 1
        grams_per_window = self._window - self._gram + 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span += step
        return ranks.astype(np.int32)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes starting at each position, zero-padding past the end."""
    words = sliding_uint64(np.concatenate([data, np.zeros(size, np.uint8)])).copy()
    hashes = np.zeros(len(data), np.uint64)
    for offset in range(0, size, 8):
        block = words[offset : offset + len(data)]
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += (
            block if offset + 8 <= size else block & (1 << 8 * (size - offset)) - 1
        )
    return splitmix64(hashes)
