"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al., 2024).

Candidates are partitioned into shards and queries into tiles, with one task per (tile, shard) pair.
Each shard is split into blocks of consecutive rows, and each block stores the maximum of every term
(the positive or negative part of a dimension). The query-weighted sum of these maxima is an upper
bound on the block's scores. Each query scores blocks through their forward indexes in descending
bound order, until the bound falls below its kth best score. Per-shard results are then merged.

Pruning is data-dependent: effective for sparse or clustered vectors, but not for random noise.
"""

from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onemark.llm.arrays import expand_counts, run_starts
from onemark.llm.vectors import (
    SCORE_SCHEMA,
    BlockPartitioner,
    InnerProducts,
    score_sort_order,
    long_score,
    to_padded_matrices,
    encode_scores,
)

SHARD_ROWS = 16_384
TILE_ROWS = 16_384
BLOCK_ROWS = 32
_QUERIES_AT_ONCE = 1024


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need integer ids and integer vectors, as produced by `vectors.quantize`. Components
    may have any magnitude, but a returned score that overflows a long raises an error. Ranks start
    at 1, with ties broken by smaller id. Rows with a null id or vector are ignored. Short or empty
    vectors are zero-padded. Queries are deduplicated, while duplicate candidates each get their own
    rank. If either input is empty, so is the result. Other columns are ignored, regardless of their
    names, and shard and tile sizes do not affect the result.
    """

    def select_valid_rows(rows: DataFrame) -> DataFrame:
        columns = F.col(id_column).cast("long"), vector_column
        return rows.select(*columns).toDF("id", "vector").dropna()

    hits_df = BlockPartitioner(
        queries.count(), tile_rows, candidates.count(), shard_rows
    ).apply(
        partial(_search_cell, k=k, skip_own_id=skip_own_id),
        select_valid_rows(queries).distinct(),
        select_valid_rows(candidates),
        f"query_id long, query long, id long, {SCORE_SCHEMA}",
    )
    window = Window.partitionBy("query_id", "query").orderBy(score_sort_order())
    top_k_df = hits_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
    score = long_score().alias("score")
    return top_k_df.select("query_id", "rank", F.col("id").alias("vec_id"), score)


class BlockIndex:
    """Block-max index over one shard, storing each block's maximum and minimum per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, block_rows: int = BLOCK_ROWS):
        # Group rows by their dominant term to tighten the bounds.
        order = np.lexsort((ids, np.hstack([rows, -rows]).argmax(axis=1)))
        self._ids = ids[order]
        self._vectors = rows[order]
        self._block_rows = block_rows
        starts = np.arange(0, len(ids), block_rows)
        self._highest = np.maximum.reduceat(self._vectors, starts).astype(float)
        self._lowest = np.minimum.reduceat(self._vectors, starts).astype(float)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate ids and scores of each query's top `k` rows.

        The number of blocks per query doubles each round. Queries that need the same block in a
        round share one scan of it.
        """
        bounds = self._bounds(queries)
        products = InnerProducts(queries, self._vectors)
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        top_hits = [np.zeros(0, np.int64)] * 3
        kth_scores, kth_ids = np.zeros((2, len(queries), 1), np.int64)
        needs_hits = np.ones((len(queries), 1), bool)
        offset = 0
        while (
            to_scan := needs_hits | (bounds[:, offset : 2 * offset + 1] >= kth_scores)
        ).any():
            query_indices, steps = np.nonzero(to_scan)
            blocks = order[query_indices, offset + steps]
            block_order = np.argsort(blocks)
            query_indices = query_indices[block_order]
            blocks = blocks[block_order]
            hits = [top_hits]
            for start, end in pairwise([*run_starts(blocks), len(blocks)]):
                batch = query_indices[start:end]
                row_start = blocks[start] * self._block_rows
                block_slice = slice(row_start, row_start + self._block_rows)
                ids = self._ids[block_slice]
                scores = products.between(batch, block_slice)
                wins_tie = (scores == kth_scores[batch]) & (ids < kth_ids[batch])
                is_hit = needs_hits[batch] | (scores > kth_scores[batch]) | wins_tie
                if exclude_ids is not None:
                    is_hit &= ids != exclude_ids[batch, None]
                hit_queries, hit_rows = np.nonzero(is_hit)
                hits.append(
                    [batch[hit_queries], ids[hit_rows], scores[hit_queries, hit_rows]]
                )
            top_hits, ranks = _top_k_per_query(*map(np.concatenate, zip(*hits)), k)
            filled, ids, scores = (column[ranks == k - 1] for column in top_hits)
            kth_scores = kth_scores.astype(scores.dtype)
            kth_scores[filled, 0], kth_ids[filled, 0], needs_hits[filled] = (
                scores,
                ids,
                False,
            )
            self.blocks_scored += len(blocks)
            offset = 2 * offset + 1
        return tuple(top_hits)

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return score upper bounds per query and block, widened for floating-point rounding."""
        weights = queries.astype(float)
        bounds = (
            weights.clip(min=0) @ self._highest.T + weights.clip(max=0) @ self._lowest.T
        )
        max_abs = np.abs(weights) @ np.maximum(self._highest, -self._lowest).T
        return np.nan_to_num(
            bounds + (max_abs >= 2**52) * max_abs * 1e-9, nan=inf, posinf=inf
        )


def _top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[list[np.ndarray], np.ndarray]:
    order = np.lexsort((ids, -scores, queries))
    _, ranks = expand_counts(np.bincount(queries))
    order = order[ranks < k]
    return [queries[order], ids[order], scores[order]], ranks[ranks < k]


def _search_cell(
    tile: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Search one candidate shard for one tile of queries.

    The `query` column is the index in the sorted tile, and distinguishes queries that share an id.
    """
    results = [[np.zeros(0, np.int64)] * 4]
    if len(tile) and len(shard):
        queries, candidates = to_padded_matrices(tile, shard)
        index = BlockIndex(shard["id"].to_numpy(), candidates)
        order = np.lexsort((*queries.T, tile["id"].to_numpy()))
        query_ids = tile["id"].to_numpy()[order]
        queries = queries[order]
        for start in range(0, len(tile), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            query_indices, *hits = index.search(
                queries[batch], k, query_ids[batch] if skip_own_id else None
            )
            results.append(
                [query_ids[start + query_indices], start + query_indices, *hits]
            )
    *columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        dict(zip(["query_id", "query", "id"], columns)) | encode_scores(scores)
    )
