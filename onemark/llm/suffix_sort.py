"""Stages of the distributed suffix merge sort: run generation, merging and repeat detection.

Suffixes with the same first n-gram are routed to the same final merge. When there are more merges
than one task's fan-out allows, runs pass through several levels, each of which merges and
repartitions its input. Every level reports duplicate entries immediately and forwards only one of
them, so copies of a frequently repeated passage never accumulate in a single task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from struct import unpack
from zlib import crc32

import numpy as np
import pyarrow as pa

from onemark.llm.anchors import AnchorFinder, gram_size
from onemark.llm.arrays import (
    to_ragged_bytes,
    duplicate_mask,
    run_starts,
    slice_by_bytes,
    iter_sorted_groups,
)
from onemark.llm.suffix_runs import (
    ORIGIN,
    REPORTED_ORIGIN,
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)

# Shuffle record schema: a target merge id, plus either a sorted run or spans already detected.
MESSAGE = pa.schema({"merge": pa.int64(), "run": pa.binary(), "spans": pa.binary()})
_SPAN = np.dtype(
    [("doc", "<i8"), ("checksum", "<u4"), ("start", "<i4"), ("end", "<i4")]
)
SPANS = pa.schema(dict.fromkeys(_SPAN.names, pa.int64()))

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class MergeSort:
    """A merge sort with `fan_out ** levels` merges per level, each of about `run_entries` entries.

    With `keep_first`, the first occurrence of a window is not reported as a repeat.
    """

    window: int
    run_entries: int
    fan_out: int
    levels: int
    keep_first: bool = False

    def form_runs(
        self, batches: Batches, finder: AnchorFinder
    ) -> Iterator[pa.RecordBatch]:
        """Sort a partition's anchored suffixes into runs, at most `run_entries` at a time."""
        anchored = _anchored_suffixes(batches, finder)
        while suffixes := sorted(islice(anchored, self.run_entries)):
            source_id = crc32(suffixes[0][2]) % self.fan_out**self.levels
            yield self._split(suffixes, source_id, level=0)
            suffixes.clear()

    def relay(self, messages: Batches, level: int) -> Iterator[pa.RecordBatch]:
        """Merge the runs of one level and repartition them for the next."""
        for group in iter_sorted_groups(messages, "merge"):
            yield group.filter(group["spans"].is_valid()).cast(MESSAGE)
            merged = (entry[1:] for entry in _merge_received_runs(group))
            yield self._split(merged, group["merge"][0].as_py(), level)

    def find_repeats(self, messages: Batches) -> Iterator[pa.RecordBatch]:
        """Merge the runs of the last level and yield all spans covered by repeated windows."""
        for group in iter_sorted_groups(messages, "merge"):
            duplicates: list[Entry] = []
            distinct = _deduplicate_entries(
                _merge_received_runs(group), duplicates, self.keep_first
            )
            candidates = list(_filter_shared_prefix(distinct, gram_size(self.window)))
            packed = [_partial_repeat_spans(candidates, self.window, self.keep_first)]
            packed.append(_full_repeat_spans(duplicates))
            spans = np.frombuffer(
                b"".join(packed + group["spans"].drop_null().tolist()), _SPAN
            )
            yield pa.record_batch(
                [spans[name].astype(np.int64) for name in _SPAN.names], SPANS
            )

    def _split(
        self, suffixes: Iterable[tuple], source_id: int, level: int
    ) -> pa.RecordBatch:
        """Partition sorted suffixes into runs by this level's digit of their final merge id."""
        gram_length = gram_size(self.window)
        stride = self.fan_out**level
        runs: dict[int, list[Entry]] = defaultdict(list)
        for suffix, context, origin in suffixes:
            run = runs[crc32(suffix[:gram_length]) // stride % self.fan_out]
            run.append(
                (
                    common_prefix(run[-1][1], suffix) if run else 0,
                    suffix,
                    context,
                    origin,
                )
            )
        base_id = source_id - source_id // stride % self.fan_out * stride
        duplicates: list[Entry] = []
        messages = []
        for digit, run in runs.items():
            distinct = list(_deduplicate_entries(run, duplicates, self.keep_first))
            messages.append(
                {"merge": base_id + digit * stride, "run": encode_run(distinct)}
            )
        messages.append({"merge": source_id, "spans": _full_repeat_spans(duplicates)})
        return pa.RecordBatch.from_pylist(messages, MESSAGE)


def _anchored_suffixes(
    batches: Batches, finder: AnchorFinder
) -> Iterator[tuple[bytes, ...]]:
    """Yield the suffix, left context and origin of every anchor."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            data = to_ragged_bytes(batch["text"][rows])
            anchors = finder.find(data)
            row_ids = np.searchsorted(data.offsets, anchors.at, side="right") - 1
            origins = np.empty(len(row_ids), ORIGIN)
            origins["at"] = anchors.at - data.offsets[row_ids]
            for key in ("doc", "checksum"):
                origins[key] = batch[key][rows].to_numpy()[row_ids]
            content = data.values.tobytes()
            origin_bytes = origins.tobytes()
            width = ORIGIN.itemsize
            for i, (pos, start, end) in enumerate(zip(*map(memoryview, anchors))):
                yield content[pos:end], content[start:pos], origin_bytes[
                    i * width : (i + 1) * width
                ]


def _merge_received_runs(messages: pa.RecordBatch) -> Iterator[Entry]:
    return merge_runs(map(decode_run, messages["run"].drop_null().tolist()))


def _deduplicate_entries(
    entries: Iterable[Entry], duplicates: list[Entry], keep_first: bool
) -> Iterator[Entry]:
    """Yield distinct entries, appending any repeats not yet reported to `duplicates`."""
    first_lcp, current_suffix, origins = 0, b"", {}
    for entry in chain(entries, [(-1, b"", b"", b"")]):
        lcp, suffix, context, origin = entry
        if lcp < len(suffix):
            for pending in origins.items():
                yield first_lcp, current_suffix, *pending
                first_lcp = len(current_suffix)
            first_lcp, current_suffix, origins = lcp, suffix, {context: origin}
        elif context in origins and keep_first:
            origins[context], *later_origins = sorted(
                {origins[context], origin}, key=_origin_sort_key
            )
            duplicates += [(*entry[:3], loc) for loc in later_origins]
        elif context in origins:
            duplicates += [
                (*entry[:3], loc)
                for loc in (origins[context], origin)
                if loc != REPORTED_ORIGIN
            ]
            origins[context] = REPORTED_ORIGIN
        else:
            origins[context] = origin


def _filter_shared_prefix(
    entries: Iterable[Entry], gram_length: int
) -> Iterator[Entry]:
    """Yield entries sharing their first n-gram with a neighbour. Only these can contain repeats."""
    unpaired = None
    for entry in entries:
        if entry[0] < gram_length:
            unpaired = entry
            continue
        if unpaired:
            yield unpaired
        unpaired = None
        yield entry


def _full_repeat_spans(entries: list[Entry]) -> bytes:
    bytes_before = np.array([len(context) for _, _, context, _ in entries])
    bytes_after = np.array([len(suffix) for _, suffix, _, _ in entries])
    return _pack_spans(entries, bytes_before, bytes_after)


def _partial_repeat_spans(entries: list[Entry], window: int, keep_first: bool) -> bytes:
    """Return the packed spans of windows shared between entries, which must be sorted by suffix.

    Two windows starting `offset` bytes before their anchors are equal if the last `offset` bytes of
    their left contexts match and their suffixes match over the rest of the window. Each condition
    corresponds to a range of an LCP array.
    """
    reversed_contexts = [context[::-1] for _, _, context, _ in entries]
    order = sorted(range(len(entries)), key=reversed_contexts.__getitem__)
    reversed_contexts.sort()
    lcps = np.array([entry[0] for entry in entries] + [-1])
    context_lcps = np.array(
        [*map(common_prefix, [b"", *reversed_contexts], reversed_contexts), -1]
    )
    context_ranks = np.argsort(order)
    max_lcps = np.maximum(lcps[:-1], lcps[1:])
    max_context_lcps = np.maximum(context_lcps[:-1], context_lcps[1:])[context_ranks]

    bytes_before, bytes_after = np.zeros((2, len(entries)), np.int64)
    origin_ranks = (
        np.argsort(np.argsort(_unpack_origins(entries))) if keep_first else None
    )
    for offset in range(window - gram_size(window) + 1):
        candidates = np.flatnonzero(
            (max_lcps >= window - offset) & (max_context_lcps >= offset)
        )
        suffix_groups = np.cumsum(lcps < window - offset)[candidates]
        context_groups = np.cumsum(context_lcps < offset)[context_ranks[candidates]]
        window_ids = suffix_groups * len(lcps) + context_groups
        if keep_first:
            window_order = np.lexsort((origin_ranks[candidates], window_ids))
            repeated = np.delete(
                candidates[window_order], run_starts(window_ids[window_order])
            )
        else:
            repeated = candidates[duplicate_mask(window_ids)]
        bytes_before[repeated] = offset
        bytes_after[repeated] = np.maximum(bytes_after[repeated], window - offset)
    return _pack_spans(entries, bytes_before, bytes_after)


def _pack_spans(
    entries: list[Entry], bytes_before: np.ndarray, bytes_after: np.ndarray
) -> bytes:
    """Serialize spans extending the given number of bytes before and after each entry's anchor."""
    origins = _unpack_origins(entries)
    spans = np.empty(len(entries), _SPAN)
    spans["doc"], spans["checksum"] = origins["doc"], origins["checksum"]
    spans["start"], spans["end"] = (
        origins["at"] - bytes_before,
        origins["at"] + bytes_after,
    )
    return spans[(bytes_after > 0) & (origins["at"] >= 0)].tobytes()


def _unpack_origins(entries: list[Entry]) -> np.ndarray:
    return np.frombuffer(b"".join(origin for _, _, _, origin in entries), ORIGIN)


def _origin_sort_key(origin: bytes) -> tuple[int, int, int]:
    """Unpack an `ORIGIN` into a tuple that sorts earlier occurrences first."""
    return unpack("<qIi", origin)
