"""Hashes and checksums for comparing sets and tables without collecting them."""

from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_fingerprint(text: Column | str) -> Column:
    """Aggregate distinct strings into an order-independent fingerprint, in constant space.

    Two different sets collide only if their size, minimum element and 128 hash bits all match.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), text)) for seed in (1, 2)]
    return F.concat_ws(" ", F.count("*"), *hashes, F.min(text))


def checksum(columns: Sequence[str], times: Column) -> Column:
    """Return an order-independent checksum of `columns`, weighting each row by `times`."""
    # Cast to string so that equal numbers hash the same regardless of type width.
    value_hash = F.xxhash64(*[F.col(column).cast("string") for column in columns])
    return F.zeroifnull(F.sum(value_hash.cast("decimal(19)") * times))


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of `df`'s columns and null positions, independent of column order."""
    columns = [
        F.to_json(f"`{name}`") if "map<" in dtype else F.col(f"`{name}`")
        for name, dtype in sorted(df.dtypes)
    ]
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def tables_fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return a fingerprint of the tables' names and rows, independent of physical layout."""
    digest = sha256()
    for name, df in sorted(tables.items()):
        hash_sums = [F.sum(row_hash(df, seed).cast("decimal(28)")) for seed in (1, 2)]
        digest.update(repr((name, *df.agg(F.count("*"), *hash_sums).first())).encode())
    return digest.hexdigest()[:32]
