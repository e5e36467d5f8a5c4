"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time near-linear in set size.

Each element's hash seeds uniformly distributed random points ("darts") in a weight-rank plane.
A dart hits a set if it lies below the weight of its element in that set. Each dart is assigned to
one signature coordinate, which keeps its lowest-ranked hit. The probability that two sets match
in a coordinate equals their weighted Jaccard similarity.

The plane is divided into regions whose weight ranges double, and each region into unit-area
strips, so only the few low-ranked darts need to be generated.
"""

from math import e, factorial, log

import numpy as np

from onemark.llm.arrays import Ragged, expand_counts, splitmix64

# Lookup table of Poisson(1) dart counts, indexed by the top 16 bits of a strip's hash.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / (e * factorial(n)) for n in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def dart_signatures(
    elements: Ragged, weights: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute a uint16 signature row per set of distinct element hashes with positive weights."""
    set_ids = elements.owners
    num_sets = len(elements.lengths)
    # This many hits fill every coordinate for most sets; the rest retry with a doubled rank limit.
    expected_hits = signature_size * (log(signature_size) + 2)
    rank_limits = expected_hits / np.bincount(set_ids, weights, num_sets)[set_ids]
    min_ranks = np.full((num_sets, signature_size), np.inf)
    hashes = elements.values
    while len(hashes):
        element_idx, ranks, bucket_draws = _generate_dart_hits(
            hashes, weights, rank_limits
        )
        buckets = (bucket_draws * signature_size).astype(np.int64)
        np.minimum.at(
            min_ranks.ravel(), set_ids[element_idx] * signature_size + buckets, ranks
        )
        needs_retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        hashes = hashes[needs_retry]
        weights = weights[needs_retry]
        set_ids = set_ids[needs_retry]
        rank_limits = 2 * rank_limits[needs_retry]
    return splitmix64(min_ranks.view(np.uint64)).astype("<u2")


def _generate_dart_hits(
    hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and a uniform draw per dart within weight and rank limits."""
    element_idx, level = expand_counts(np.ceil(np.log2(weights + 1)).astype(np.int64))
    heights = 1 << level
    scaled_limits = rank_limits[element_idx] * heights
    region, strip = expand_counts(np.ceil(scaled_limits).astype(np.int64))
    strip_hashes = splitmix64(
        splitmix64(hashes[element_idx] + level.view(np.uint64))[region]
        + strip.view(np.uint64)
    )

    strip_idx, dart_idx = expand_counts(
        _POISSON_DART_COUNTS[(strip_hashes >> 48).view(np.int64)]
    )
    dart_hashes = splitmix64(strip_hashes[strip_idx] + dart_idx.view(np.uint64))
    scaled_ranks = strip[strip_idx] + (dart_hashes >> 11).view(np.int64) * 2.0**-53
    region = region[strip_idx]
    valid_idx = np.flatnonzero(scaled_ranks <= scaled_limits[region])
    scaled_ranks = scaled_ranks[valid_idx]
    region = region[valid_idx]
    random_bits = splitmix64(dart_hashes[valid_idx])

    element_idx = element_idx[region]
    heights = heights[region]
    weight_draws, bucket_draws = (
        random_bits.view(np.uint32).reshape(-1, 2) * 2.0**-32
    ).T
    is_hit = heights - 1 + weight_draws * heights < weights[element_idx]
    return element_idx[is_hit], (scaled_ranks / heights)[is_hit], bucket_draws[is_hit]
