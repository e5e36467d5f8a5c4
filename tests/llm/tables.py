"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate columns.
COLLIDING_COLUMNS = [
    "doc",
    "checksum",
    "row",
    "node",
    "line",
    "key",
    "_found",
    "_fields",
    "_key_doc",
    "a.b",
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Convert tuples to a DataFrame that Spark can scan without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_colliding_columns(df, *output_cols):
    """Add columns whose names collide with intermediate columns and with `output_cols`."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, "_route", *output_cols]}
    )


def colliding_columns_preserved(rows):
    """Return whether the non-output columns added by `with_colliding_columns` are unchanged."""
    return all(
        row[name] == "mine" for row in rows for name in [*COLLIDING_COLUMNS, "_route"]
    )


def words(seed, count):
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7)) for _ in range(count)
    ]


def prose(seed, count):
    """Generate a sentence of `count` random words."""
    return " ".join(words(seed, count)) + "."
