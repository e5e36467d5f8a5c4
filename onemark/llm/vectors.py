"""Integer vectors of arbitrary magnitude, and block partitioning for all-pairs scoring.

Components are integers, stored as doubles or in an integer type. Arithmetic on them is exact:
it uses floating point where no rounding can occur, and Python integers otherwise.
"""

from collections.abc import Callable, Sequence
from math import ceil, inf, nan, sumprod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from onemark.operators.joins import shuffle_partitions

# Task output: `score` is clamped to the long range; `wide_score` has the exact value on overflow.
SCORE_SCHEMA = "score long, wide_score binary"
LONG_MAX = 2**63 - 1

# Wide enough for any inner product of doubles. The offset makes byte order match numeric order.
_WIDE_BYTES = 264
_WIDE_OFFSET = 2 ** (8 * _WIDE_BYTES - 1)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), as a double so no finite float overflows.

    Returns null if the vector is null, or if any component is null or not finite.
    """

    def scaled_floor(x: Column) -> Column:
        nearest = F.rint(x * scale)
        return nearest - (nearest > x * scale).cast("double")

    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # array_contains returns null if there is no match and the array contains a null.
    has_pos_inf, has_neg_inf, has_nan = (
        F.array_contains(doubles, value) for value in (inf, -inf, nan)
    )
    return F.when(
        ~(has_pos_inf | has_neg_inf | has_nan), F.transform(doubles, scaled_floor)
    )


class BlockPartitioner:
    """Hash-partitions queries into tiles and candidates into shards by their `id` column.

    Each task processes one tile-shard pair, so its memory use is independent of the table sizes.
    """

    def __init__(self, queries: int, tile_rows: int, candidates: int, shard_rows: int):
        self._parts = {
            "tile": max(ceil(queries / tile_rows), 1),
            "shard": max(ceil(candidates / shard_rows), 1),
        }

    def apply(
        self,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        queries: DataFrame,
        candidates: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `search` to every tile-shard pair. Either side may be empty."""
        tiles = self._deal(queries, "tile", "shard")
        return tiles.cogroup(self._deal(candidates, "shard", "tile")).applyInArrow(
            search, schema
        )

    def _deal(self, df: DataFrame, bucket_col: str, replica_col: str) -> GroupedData:
        bucket = F.pmod(F.xxhash64("id"), F.lit(self._parts[bucket_col])).cast("int")
        replicas = F.explode(F.sequence(F.lit(0), F.lit(self._parts[replica_col] - 1)))
        df = df.withColumn(bucket_col, bucket).withColumn(replica_col, replicas)
        return df.repartition(shuffle_partitions(df), *self._parts).groupBy(
            *self._parts
        )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's `vector` column to a matrix, padded to the longest vector overall."""
    width = max(max_dimension(table["vector"]) for table in tables) or 1
    return [to_padded_matrix(table["vector"], width) for table in tables]


def max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest vector."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def max_abs_value(matrix: np.ndarray) -> int:
    """Return the largest absolute value in the matrix."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def as_integers(matrix: np.ndarray, limit: int) -> np.ndarray:
    """Cast the matrix to int64 if its `max_abs_value` is below `limit`, else to Python integers."""
    if max_abs_value(matrix) < limit:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


class InnerProducts:
    """Computes exact inner products between the rows of two matrices."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray):
        upper_bound = (
            max(max_abs_value(queries), 1)
            * max(max_abs_value(candidates), 1)
            * queries.shape[1]
        )
        self._may_round = upper_bound >= 2**53
        if not self._may_round:
            dtype = np.float32 if upper_bound < 2**24 else np.float64
            queries = queries.astype(dtype)
            candidates = candidates.astype(dtype)
        self._queries = queries
        self._candidates = candidates

    def between(
        self, queries: Sequence[int], candidates: Sequence[int] | slice
    ) -> np.ndarray:
        """Return the score matrix for the given query (row) and candidate (column) indices."""
        left = self._queries[queries]
        right = self._candidates[candidates]
        if not self._may_round:
            return (left @ right.T).astype(np.int64)
        a, b = left.astype(float), right.astype(float)
        is_exact = np.abs(a) @ np.abs(b).T < 2**52
        scores = np.where(is_exact, a @ b.T, 0).astype(np.int64).astype(object)
        for row, column in np.argwhere(~is_exact):
            scores[row, column] = sumprod(map(int, left[row]), map(int, right[column]))
        return as_integers(scores, LONG_MAX)


def encode_scores(scores: np.ndarray) -> dict[str, pa.Array]:
    """Encode exact scores as the `SCORE_SCHEMA` columns."""
    wide_scores = [None] * len(scores)
    for row in np.flatnonzero(np.abs(scores) >= LONG_MAX):
        wide_scores[row] = (int(scores[row]) + _WIDE_OFFSET).to_bytes(_WIDE_BYTES)
    clamped = scores.clip(-LONG_MAX, LONG_MAX).astype(np.int64)
    return {
        "score": pa.array(clamped),
        "wide_score": pa.array(wide_scores, pa.binary()),
    }


def decode_score(score: int, wide_score: bytes | None) -> int:
    """Decode the `SCORE_SCHEMA` columns into the exact score."""
    return score if wide_score is None else int.from_bytes(wide_score) - _WIDE_OFFSET


def score_sort_order() -> list[Column]:
    """Return the sort order for `SCORE_SCHEMA` rows: score descending, then `id` ascending."""
    return [F.desc("score"), F.desc("wide_score"), F.asc("id")]


def long_score(score_col: str = "score", wide_score_col: str = "wide_score") -> Column:
    """Return the `SCORE_SCHEMA` columns as a single long, failing the job on overflow."""
    overflow = F.raise_error(
        "a score of the result does not fit in 64 bits; use a smaller scale"
    )
    return F.when(F.isnull(wide_score_col), F.col(score_col)).otherwise(overflow)
