"""Helpers for building small registers from Python rows. All names and values are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onemark import Register
from onemark.schemas import TABLES

OPEN_END_DATE = datetime(9999, 12, 31, 23, 59, 59)

SCHEMAS = {
    **TABLES,
    "part": {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
    },
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "list": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_month):
    return None if day_of_month is None else datetime(2024, 1, day_of_month)


def point(globalid, created=1, name="MR43", project="1332", **columns):
    return {
        "globalid": globalid,
        "projeto": project,
        "nome_ponto": name,
        "created_date": day(created),
        **columns,
    }


def make_occupations(*parent_ids):
    """Return one occupation row per parent ID, with sequential IDs O1, O2 and so on."""
    return [
        {"globalid": f"O{n}", "parentglobalid": parent_id}
        for n, parent_id in enumerate(parent_ids, 1)
    ]


def rule(projects, points, canonical_project="1332", canonical_point="MR43"):
    return {
        "projects": projects,
        "points": points,
        "canonical_project": canonical_project,
        "canonical_point": canonical_point,
    }


def make_edit(edit_id, op, edit_day, objectid=1, name="MR43"):
    return point(
        "A",
        name=name,
        edit_id=edit_id,
        op=op,
        edited_at=day(edit_day),
        objectid=objectid,
    )


def make_arrow_table(name, rows):
    """Build an Arrow table. By default, IDs start at 1, rows are current and other columns are null."""
    columns = SCHEMAS[name]
    defaults = {"gdb_from_date": day(1), "gdb_to_date": OPEN_END_DATE}
    rows = [
        {next(iter(columns)): row_number, "objectid": row_number, **defaults, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, **tables) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_chained_register(register):
    """Open a register that reads this register's output and writes to a new directory."""
    return Register.open(
        register.spark, register.snapshot.root, f"{register.snapshot.root}-next"
    )


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def values(df, *columns):
    """Collect a DataFrame into a Counter of tuples, or of scalars if one column is requested."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
