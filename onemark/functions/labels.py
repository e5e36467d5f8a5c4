"""Helpers for naming columns and labelling rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to the lower-case `name` until it collides with no column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def explode_matching_labels(**conditions: Column) -> Column:
    """Emit one row per true condition, labelled with the condition's name."""
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.explode(F.array_remove(F.array(labels), ""))
