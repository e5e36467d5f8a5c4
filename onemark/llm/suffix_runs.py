"""Sorted suffix runs, front-coded for the shuffle and merged with an LCP-aware loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). LCP is the
length of the longest common prefix. A sorted stream is a sequence of (LCP with the previous suffix,
suffix, left context, origin). The suffix extends from its anchor to the end of the anchor's last
window. The left context holds the bytes from the start of the first window up to the anchor.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from onemark.llm.arrays import lengths_to_offsets

Entry = tuple[int, bytes, bytes, bytes]

# The document and byte offset at which a suffix starts.
ORIGIN = np.dtype([("doc", "<i8"), ("checksum", "<u4"), ("at", "<i4")])
# Sentinel origin for a deduplicated entry whose occurrences have all been reported as repeats.
REPORTED_ORIGIN = np.array((0, 0, -1), ORIGIN).tobytes()

_SIZE = np.dtype("<u4")
_HEADER_BYTES = 3 * _SIZE.itemsize + ORIGIN.itemsize
_EXHAUSTED = (-1, b"", b"", b"")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP of two byte strings, assuming their first `known` bytes match."""
    end = min(len(a), len(b))
    # Most strings differ within a few bytes, so compare a short chunk first.
    for stop in (min(known + 32, end), end):
        if (left := a[known:stop]) != (right := b[known:stop]):
            return (
                stop
                - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8
            )
        known = stop
    return end


def encode_run(entries: Sequence[Entry]) -> bytes:
    """Front-code and compress a sorted stream, storing only the bytes after each suffix's LCP."""
    lcps, suffixes, contexts, origins = zip(*entries)
    tails = [suffix[lcp:] for lcp, suffix in zip(lcps, suffixes)]
    sizes = np.column_stack(
        [lcps, list(map(len, tails)), list(map(len, contexts))]
    ).astype(_SIZE)
    origin_bytes = np.frombuffer(b"".join(origins), np.uint8).reshape(len(entries), -1)
    # Transposed into byte planes, the headers are mostly runs of zeros and compress well.
    headers = np.hstack([sizes.view(np.uint8), origin_bytes]).T.tobytes()
    compressor = zstandard.ZstdCompressor(level=4)
    head = compressor.compress(headers)
    body = compressor.compress(b"".join([*tails, *contexts]))
    return len(head).to_bytes(4) + head + body


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the entries of a run serialized by `encode_run`."""
    body_start = 4 + int.from_bytes(run[:4])
    planes = np.frombuffer(zstandard.decompress(run[4:body_start]), np.uint8)
    sizes, origin_bytes = np.hsplit(
        planes.reshape(_HEADER_BYTES, -1).T, [3 * _SIZE.itemsize]
    )
    lcps, tail_lengths, context_lengths = sizes.copy().view(_SIZE).T
    body = zstandard.decompress(run[body_start:])
    origins = origin_bytes.tobytes()
    offsets = lengths_to_offsets(
        np.concatenate([tail_lengths, context_lengths])
    ).tolist()
    suffix = b""
    count = len(lcps)
    width = ORIGIN.itemsize
    for i, lcp in enumerate(lcps.tolist()):
        suffix = suffix[:lcp] + body[offsets[i] : offsets[i + 1]]
        context = body[offsets[count + i] : offsets[count + i + 1]]
        yield lcp, suffix, context, origins[i * width : (i + 1) * width]


def merge_runs(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """K-way merge sorted streams, updating their LCPs without comparing known prefixes again.

    Each tree node stores its loser and the loser's LCP with that node's winner. Along the previous
    winner's path, all LCPs are relative to that winner, as is the LCP of the next entry in its
    stream. The entry with the longer LCP therefore sorts first, and only ties need a byte
    comparison, starting at that LCP.
    """
    streams = list(runs)
    heads = [next(stream, _EXHAUSTED) for stream in streams]
    num_streams = len(streams)
    losers = [None] * num_streams
    loser_lcps = [0] * num_streams

    def sift_up(candidate: int) -> tuple[int, int] | None:
        """Return the winner and its LCP, or None at an empty node while the tree is being built."""
        lcp = heads[candidate][0]
        node = (num_streams + candidate) >> 1
        while node:
            stored = losers[node]
            stored_lcp = loser_lcps[node]
            if stored is None:
                losers[node], loser_lcps[node] = candidate, lcp
                return None
            if stored_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    stored,
                    stored_lcp,
                )
            elif stored_lcp == lcp >= 0:
                left = heads[candidate][1]
                right = heads[stored][1]
                pair_lcp = loser_lcps[node] = common_prefix(left, right, lcp)
                if right[pair_lcp : pair_lcp + 1] < left[pair_lcp : pair_lcp + 1]:
                    losers[node], candidate = candidate, stored
            node >>= 1
        return candidate, lcp

    winner, lcp = [(0, -1), *map(sift_up, range(num_streams))][-1]
    while lcp >= 0:
        _, suffix, context, origin = heads[winner]
        yield lcp, suffix, context, origin
        heads[winner] = next(streams[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
