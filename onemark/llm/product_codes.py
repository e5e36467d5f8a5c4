"""Product quantisation: compress vectors to one byte per subvector (Jégou et al., 2011).

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the
nearest centroid in its subspace's codebook, found with `OrchardSearch`. Codebooks are trained on
all rows with Lloyd's algorithm in integer arithmetic, so they do not depend on partitioning or row
order. Each iteration is one scan: tasks pre-aggregate per centroid and shuffle only partial sums.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.errors import OnemarkError
from onemark.llm.arrays import Ragged, to_ragged_bytes
from onemark.llm.frames import left_join_as_struct, with_fields
from onemark.llm.orchard import OrchardSearch
from onemark.llm.vectors import (
    LONG_MAX,
    as_integers,
    max_dimension,
    max_abs_value,
    to_padded_matrix,
)

# Partial sums are shuffled as digits of this many bits, so neither they nor their totals overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids, indexed by (subspace, centroid, dimension)."""

    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of all components in decimal, identifying the codebooks that produced a code."""
        return sha256(",".join(map(str, self.entries.flat)).encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into subvectors, indexed by (subspace, row, dimension)."""
        parts, _, sub_dim = self.entries.shape
        if max_dimension(vectors) > parts * sub_dim:
            raise ValueError(
                f"a vector is longer than the {parts * sub_dim} components trained"
            )
        return (
            to_padded_matrix(vectors, parts * sub_dim)
            .reshape(-1, parts, sub_dim)
            .swapaxes(0, 1)
        )

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-centroid indices and squared distances, indexed by (subspace, row)."""
        nearest = [
            search.nearest(points) for search, points in zip(self._searches, parts)
        ]
        indices, distances = zip(*nearest)
        return np.stack(indices), np.stack(distances)

    @cached_property
    def _searches(self) -> list[OrchardSearch]:
        if not self.entries.size:
            raise ValueError(
                "these codebooks were trained on no vector, and can encode none"
            )
        return list(map(OrchardSearch, self.entries))


def train_codebooks(
    df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> Codebooks:
    """Train codebooks on all integer vectors in `df`, as produced by `vectors.quantize`.

    Each codebook is initialised from the `entries` vectors with the smallest ids, or from all if
    there are fewer. Each iteration assigns every subvector to its nearest centroid, breaking ties
    by lower index, then updates the centroid of each non-empty cluster to the floor of its mean.

    Null vectors are ignored. Null ids sort last, and equal ids are ordered by vector. Duplicate
    rows count once per occurrence. Vectors are zero-padded to the maximum length, rounded up to a
    multiple of `parts`, and components may have any magnitude. Input with no vectors produces
    empty codebooks. Other columns are ignored, regardless of their names.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise OnemarkError(
            "there must be at least one part, and 1 to 256 entries for each"
        )
    valid_df = (
        df.select(id_column, vector_column).toDF("id", "vector").dropna(subset="vector")
    )
    sub_dim = ceil((valid_df.agg(F.max(F.size("vector"))).first()[0] or 1) / parts)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    empty_codebooks = Codebooks(np.zeros((parts, 0, sub_dim), np.int64))
    codebooks = Codebooks(as_integers(empty_codebooks.cut(seeds), LONG_MAX))
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_centroids(codebooks, valid_df.select("vector"))
    return codebooks


def compress(
    df: DataFrame, codebooks: Codebooks, vector_column: str = "vector"
) -> DataFrame:
    """Add each vector's `code` (one byte per subvector) and squared reconstruction `error`.

    Both are null for a null vector. Short or empty vectors are zero-padded. The job fails if a
    vector exceeds the trained dimension or an error overflows a long. Duplicate rows get the same
    code, and empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    fields = pa.struct({"code": pa.binary(), "error": pa.int64()})

    def encode(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(len(vectors), fields)
        indices, distances = codebooks.assign(codebooks.cut(vectors.drop_null()))
        errors = as_integers(distances, LONG_MAX // len(distances)).sum(axis=0)
        if max_abs_value(errors) > LONG_MAX:
            raise OverflowError(
                "a vector's error does not fit in 64 bits; use a smaller scale"
            )
        offsets = np.arange(len(errors) + 1) * len(indices)
        codes = Ragged(indices.T.astype(np.uint8).ravel(), offsets)
        columns = [codes.to_binary().cast(pa.binary()), errors.astype(np.int64)]
        take_indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        return pa.StructArray.from_arrays(columns, fields=fields).take(take_indices)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it once per field.
    encode_udf = F.arrow_udf(encode, "code binary, error long").asNondeterministic()
    return with_fields(df, encode_udf(vector_column))


def decompress(
    df: DataFrame, codebooks: Codebooks, code_column: str = "code"
) -> DataFrame:
    """Add `restored`, the concatenated centroids for each code, or null for a null code."""
    parts, _, sub_dim = codebooks.entries.shape
    centroids = codebooks.entries.astype(float)

    def decode(codes: pa.Array) -> pa.Array:
        indices, offsets = to_ragged_bytes(codes)
        values = centroids[np.arange(parts), indices.reshape(-1, parts)].ravel()
        return pa.ListArray.from_arrays(offsets * sub_dim, values, mask=codes.is_null())

    return df.withColumn("restored", F.arrow_udf(decode, "array<double>")(code_column))


def with_label_error(encoded_df: DataFrame, label_column: str = "label") -> DataFrame:
    """Add `label_error`, the sum of `error` per label. Null labels form their own group.

    This shows which classes are poorly quantised. `encoded_df` is read twice, so materialize it
    first.
    """
    join_key = {"label": F.struct(F.col(label_column).alias("value"))}
    totals = encoded_df.groupBy(join_key["label"].alias("label")).agg(
        F.sum("error").alias("total")
    )
    joined_df, struct_column = left_join_as_struct(encoded_df, join_key, totals)
    return joined_df.withColumn("label_error", F.col(struct_column)["total"]).drop(
        struct_column
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. Each centroid accumulates per-dimension sums, then a count."""
    parts, n_centroids, sub_dim = codebooks.entries.shape
    shape = parts, n_centroids, sub_dim + 1

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            points = as_integers(codebooks.cut(batch["vector"]), LONG_MAX // len(batch))
            stats = np.dstack([points, np.ones(points.shape[:2], points.dtype)])
            batch_sums = np.zeros(shape, points.dtype)
            np.add.at(
                batch_sums,
                (np.arange(parts)[:, None], codebooks.assign(points)[0]),
                stats,
            )
            sums += batch_sums.astype(object)
        yield from _split_into_digits(sums.ravel())

    digits = vectors.mapInArrow(
        aggregate_partition, "cell long, place long, digit long"
    )
    totals = np.zeros(shape, object)
    for cell, place, total in digits.groupBy("cell", "place").sum("digit").collect():
        totals.flat[cell] += total << _DIGIT_BITS * place
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(as_integers(means, LONG_MAX))


def _split_into_digits(numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the signed digits of each number, least significant `place` first."""
    for place in count():
        remaining = np.abs(numbers) >> _DIGIT_BITS * place
        if not len(cells := np.flatnonzero(remaining)):
            return
        digits = (remaining % 2**_DIGIT_BITS * np.sign(numbers))[cells].astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), place), "digit": digits}
        )
