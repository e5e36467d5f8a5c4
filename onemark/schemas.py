"""Schema definitions and validation for the register's tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from onemark.errors import SchemaError

Schema = Mapping[str, str]

# Panorama, bubble-level, height and sketch photos; each kind has its own table.
PHOTO_KINDS = ("pano", "bolha", "altura", "croqui")

POINT: Schema = {
    "objectid": "bigint",
    "globalid": "string",
    "projeto": "string",
    "nome_ponto": "string",
    "local_ponto": "string",
    "tipo_ponto": "string",
    "cadastrador": "string",
    "created_date": "timestamp_ntz",
    "created_user": "string",
}
PHOTO: Schema = {"objectid": "bigint", "globalid": "string", "parentglobalid": "string"}
OCCUPATION: Schema = {**PHOTO, "created_date": "timestamp_ntz"}
VALIDITY: Schema = {"gdb_from_date": "timestamp_ntz", "gdb_to_date": "timestamp_ntz"}
RULE: Schema = {
    "rule_id": "bigint",
    "canonical_project": "string",
    "canonical_point": "string",
}

# The columns needed to identify a stored point, join to it and determine its age.
POINT_IDENTITY = (
    "row_id",
    "objectid",
    "globalid",
    "projeto",
    "nome_ponto",
    "created_date",
)

# The related tables that make up a register, parents first.
REGISTER_TABLES: Mapping[str, Schema] = {
    "bases_history": {"row_id": "bigint", **POINT, **VALIDITY},
    "occupations_history": {"row_id": "bigint", **OCCUPATION, **VALIDITY},
    **{f"photos_{kind}": PHOTO for kind in PHOTO_KINDS},
    "attachments": {
        "attachment_id": "bigint",
        "rel_globalid": "string",
        "file_name": "string",
        "image": "binary",
    },
}

TABLES: Mapping[str, Schema] = {
    **REGISTER_TABLES,
    "alias_rules": {**RULE, "projects": "list", "points": "list"},
    "pattern_rules": {**RULE, "projects": "array<string>", "points": "array<string>"},
    "point_edits": {
        "edit_id": "bigint",
        "op": "string",
        "edited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **POINT,
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "pair_reviews": {
        "review_id": "bigint",
        "left_row_id": "bigint",
        "right_row_id": "bigint",
        "same_point": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
}

# Compatible stored types for each declared type. Other declared types require an exact match.
_ACCEPTED_TYPES = {
    "bigint": ("bigint", "int", "smallint"),
    "timestamp_ntz": ("timestamp_ntz", "timestamp", "date"),
    "identifier": ("string", "bigint", "int", "smallint"),
    "list": ("string", "array<string>"),
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())


def check_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Return `df` if it matches `schema`, or raise `SchemaError`. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, dtype in schema.items():
        accepted_types = _ACCEPTED_TYPES.get(dtype, (dtype,))
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] not in accepted_types:
            errors.append(
                f"{column} is {actual_types[column]}, not {' or '.join(accepted_types)}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
