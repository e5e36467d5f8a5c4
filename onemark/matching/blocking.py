"""Blocking keys that select candidate pairs of points for scoring.

Every key combines at least two attributes. A single one, such as a common name or a boilerplate
description, would group more and more unrelated points as the register grows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from onemark.functions.names import extract_digits


def blocking_keys(profile: Column) -> Column:
    """Return a profile's distinct blocking keys. Each type tolerates a different entry error."""
    project = profile["project"]
    name = profile["name"]
    site = profile["site"]
    project_number = F.nullif(extract_digits(project), F.lit(""))
    base_keys = [
        # The project has a suffix, or is missing or wrong.
        _blocking_key("stem", F.substring_index(project, " ", 1), name),
        _blocking_key(
            "login", profile["login"], F.trunc(profile["created"], "year"), name
        ),
        _blocking_key("site and name", site, name),
        # The name is missing or wrong.
        _blocking_key("site and project", site, project),
        _blocking_key("id", profile["globalid"], profile["number"]),
    ]
    # One letter of the name, or one digit of the project, was mistyped.
    name_keys = _deletion_variants(name, "[^0-9]")
    number_keys = _deletion_variants(project_number, ".")
    name_keys = F.transform(
        name_keys, lambda variant: _blocking_key("name", project, variant)
    )
    number_keys = F.transform(
        number_keys, lambda variant: _blocking_key("digits", variant, name)
    )
    return F.array_distinct(
        F.array_compact(F.concat(F.array(base_keys), name_keys, number_keys))
    )


def _blocking_key(key_type: str, *values: Column) -> Column:
    all_non_null = F.least(*[value.isNotNull() for value in values])
    return F.when(all_non_null, F.xxhash64(F.lit(key_type), *values))


def _deletion_variants(text: Column, pattern: str) -> Column:
    """Return the text and each variant formed by deleting one character matching `pattern`."""

    def delete_char(position: Column) -> Column:
        is_match = F.substring(text, position, 1).rlike(pattern)
        return F.when(is_match, F.overlay(text, F.lit(""), position, 1))

    positions = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_append(F.transform(positions, delete_char), text)
