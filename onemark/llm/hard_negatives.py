"""Mine training triplets: an anchor, a same-label positive and a different-label hard negative.

A negative that scores above the positive is often a mislabelled positive, and one far below it
gives no training signal, so negatives are selected from a window just below the positive's score.

Candidates are partitioned into shards and anchors into tiles. Each task builds a `MultiIndex` on
one shard and queries it with one tile, and the per-shard results are merged. This runs once for
the positives and once for the negatives in their score windows. Both searches are exact.
"""

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onemark.llm.multi_index import MultiIndex, ScoreWindow
from onemark.llm.vectors import (
    SCORE_SCHEMA,
    BlockPartitioner,
    InnerProducts,
    score_sort_order,
    decode_score,
    long_score,
    to_padded_matrices,
    encode_scores,
)
from onemark.sources.workspace import materialize

SHARD_ROWS = 16_384
TILE_ROWS = 8_192

_ANCHOR = ["anchor_id", "variant"]
_HITS = f"anchor_id long, variant long, slot long, id long, {SCORE_SCHEMA}"

# (anchor index within the tile, score window index, candidate ids, candidate scores)
_Hits = tuple[int, int, np.ndarray, np.ndarray]


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    id_column: str = "vec_id",
    vector_column: str = "vector",
    label_column: str = "label",
    shard_rows: int = SHARD_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each anchor's top `positives`, find the top `negatives` within `percents` of their score.

    Both inputs contain integer ids, labels, and integer vectors as produced by `vectors.quantize`.
    Candidates are ranked by descending inner product with the anchor, then by ascending id.
    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. Score windows are inclusive, and a positive scoring below zero has no window.

    Rows with a null id, label or vector are excluded, as are candidates with the anchor's id.
    Shorter vectors, including empty ones, are zero-padded. Anchors are deduplicated, but duplicate
    candidates are ranked separately. If either input is empty, the result is empty. Components may
    have any magnitude, but a returned score that overflows a long raises an error. Other columns
    are ignored regardless of name, and shard and tile sizes do not affect the result.
    """

    def select_valid_rows(df: DataFrame) -> DataFrame:
        columns = (
            F.col(id_column).cast("long"),
            vector_column,
            F.col(label_column).cast("string"),
        )
        return df.select(*columns).toDF("id", "vector", "label").dropna()

    # Use a content hash to distinguish anchors that share an id.
    distinct_df = (
        select_valid_rows(anchors)
        .distinct()
        .withColumn("variant", F.xxhash64("vector", "label"))
    )
    queries_df = materialize(distinct_df, "anchors")
    partitioner = BlockPartitioner(
        queries_df.count(), tile_rows, candidates.count(), shard_rows
    )

    search = partial(_find_positives, k=positives)
    positives_df = _merge_top_k(
        partitioner.apply(search, queries_df, select_valid_rows(candidates), _HITS),
        positives,
    )
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score", "wide_score"))
    )
    positives_df = (
        positives_df.groupBy(_ANCHOR)
        .agg(sorted_positives)
        .toDF("id", "variant", "positives")
    )
    matched_df = materialize(
        queries_df.join(positives_df, ["id", "variant"]), "positives"
    )

    search = partial(_find_negatives, k=negatives, percents=percents)
    negatives_df = _merge_top_k(
        partitioner.apply(search, matched_df, select_valid_rows(candidates), _HITS),
        negatives,
    )
    exploded_df = matched_df.select("id", "variant", F.posexplode("positives"))
    return negatives_df.join(
        exploded_df.toDF(*_ANCHOR, "slot", "positive"), [*_ANCHOR, "slot"]
    ).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        long_score("positive.score", "positive.wide_score").alias("positive_score"),
        long_score().alias("negative_score"),
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` hits per score window across shards. Each task takes a local top-k first."""
    window = Window.partitionBy(*_ANCHOR, "slot").orderBy(score_sort_order())
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


class _Block:
    """A tile of anchors and a shard of candidates, with integer-encoded labels."""

    def __init__(self, tile: pa.Table, shard: pa.Table):
        self.anchors, self.candidates = to_padded_matrices(tile, shard)
        unique_labels = pc.unique(shard["label"])
        self.anchor_labels, self.labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (tile, shard)
        )
        self._tile = tile
        self._ids = shard["id"].to_numpy()
        self._anchor_ids = tile["id"].to_numpy()
        self._products = InnerProducts(self.anchors, self.candidates)

    def score(
        self, anchor_idx: int, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the given candidates, excluding any with the anchor's id."""
        indices = indices[self._ids[indices] != self._anchor_ids[anchor_idx]]
        return self._ids[indices], self._products.between([anchor_idx], indices)[0]

    def table(self, hits: Iterator[_Hits]) -> pa.Table:
        """Convert hits to an Arrow table with the `_HITS` schema."""
        empty = np.zeros(0, np.int64)
        anchor_indices, slots, ids, scores = zip((0, 0, empty, empty), *hits)
        counts = list(map(len, ids))
        anchor_keys = self._tile.select(["id", "variant"]).take(
            np.repeat(anchor_indices, counts)
        )
        hit_columns = {"slot": np.repeat(slots, counts), "id": np.concatenate(ids)}
        hit_columns |= encode_scores(np.concatenate(scores))
        return pa.table(dict(zip(_ANCHOR, anchor_keys.columns)) | hit_columns)


def _find_positives(tile: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    block = _Block(tile, shard)

    def search_label(label: int) -> Iterator[_Hits]:
        candidate_indices = np.flatnonzero(block.labels == label)
        index = MultiIndex(block.candidates[candidate_indices])

        def score(
            anchor_idx: int, indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return block.score(anchor_idx, candidate_indices[indices])

        for anchor_idx in np.flatnonzero(block.anchor_labels == label):
            [top_k] = index.search(
                block.anchors[anchor_idx], partial(score, anchor_idx), [(-inf, inf)], k
            )
            yield anchor_idx, 0, *top_k

    shared_labels = np.intersect1d(block.anchor_labels, block.labels)
    return block.table(hits for label in shared_labels for hits in search_label(label))


def _find_negatives(
    tile: pa.Table, shard: pa.Table, k: int, percents: tuple[int, int]
) -> pa.Table:
    block = _Block(tile, shard)

    def score(anchor_idx: int, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return block.score(
            anchor_idx,
            indices[block.labels[indices] != block.anchor_labels[anchor_idx]],
        )

    def search() -> Iterator[_Hits]:
        index = MultiIndex(block.candidates)
        for anchor_idx, positives in enumerate(tile["positives"].to_pylist()):
            if windows := _get_score_windows(positives, percents):
                query = block.anchors[anchor_idx]
                bounds = list(windows.values())
                results = index.search(query, partial(score, anchor_idx), bounds, k)
                yield from (
                    (anchor_idx, slot, *top_k) for slot, top_k in zip(windows, results)
                )

    return block.table(search() if len(tile) and len(shard) else iter(()))


def _get_score_windows(
    positives: list[dict], percents: tuple[int, int]
) -> dict[int, ScoreWindow]:
    """Map each positive's index to the integer score window for its negatives, if non-empty."""
    windows = {}
    for slot, positive in enumerate(positives):
        score = decode_score(positive["score"], positive["wide_score"])
        min_score = -(-percents[0] * score // 100)
        max_score = percents[1] * score // 100
        if min_score <= max_score:
            windows[slot] = min_score, max_score
    return windows
