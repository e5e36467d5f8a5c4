"""Normalisation of manually entered names for comparison.

The *match key* is case-insensitive for both names and determines what a repair merges. The
*report key* is case-sensitive for the project and determines what the duplicate reports list. Both
trim only leading and trailing spaces, so ``MR 24``, ``MR24`` and ``MR-24`` remain distinct unless a
rule merges them.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["project_key", "name_key"]
LIST_SEPARATOR = r"\s*,\s*"

# Unicode letters and decimal digits, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def folded(text: Column | str) -> Column:
    """Trim and upper-case the text, preserving tabs and inner spaces."""
    return F.upper(F.trim(text))


def normalize_or_null(text: Column | str) -> Column:
    """Trim and upper-case the text, returning null if it is blank."""
    return F.nullif(folded(text), F.lit(""))


def match_key(
    project: Column | str = "projeto", name: Column | str = "nome_ponto"
) -> dict[str, Column]:
    """Return the `KEY` columns that repairs group by."""
    return {"project_key": folded(project), "name_key": folded(name)}


def report_key() -> dict[str, Column]:
    """Return the `KEY` columns that the duplicate reports group by."""
    return {"project_key": F.trim("projeto"), "name_key": folded("nome_ponto")}


def has_key() -> Column:
    """Check that the project and point names are both non-null. Blank names are allowed."""
    return F.isnotnull("projeto") & F.isnotnull("nome_ponto")


def with_match_key(points: DataFrame) -> DataFrame:
    """Filter to points with a non-null match key and add the key columns."""
    return points.where(has_key()).withColumns(match_key())


def key_display_columns() -> list[Column]:
    """Return the `KEY` columns aliased to their display names for reports."""
    return [
        F.col("project_key").alias("projeto"),
        F.col("name_key").alias("nome_ponto"),
    ]


def serialize_key() -> Column:
    """Encode the `KEY` columns as one collision-free string, or null if either is null."""
    return F.concat(F.length("project_key").cast("string"), F.lit(":"), *KEY)


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list, dropping whitespace around the commas."""
    return F.split(text, LIST_SEPARATOR)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def words(text: Column | str) -> Column:
    """Split the text into a sorted array of distinct upper-case words."""
    tokens = F.regexp_extract_all(F.upper(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def loose(text: Column | str) -> Column:
    """Upper-case the text and strip accents, whitespace and punctuation."""

    # Spark has no built-in Unicode normalisation.
    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return F.regexp_replace(normalize_nfd(folded(text)), f"[^{WORD_CHARACTERS}]", "")
