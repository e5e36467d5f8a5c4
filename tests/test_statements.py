"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from onemark.cli.reports import QUERIES
from onemark.statements import statement_for

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if statement_for(query)]
ORDERED_QUERIES = {"find_points", "duplicate_groups", "rank_duplicates", "rank_point"}


def run_statement(statement, folder):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def to_hashable_rows(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


@pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, datasets, query, dataset):
    columns, rows = results(query, dataset)
    expected_columns, expected_rows = run_statement(
        statement_for(QUERIES[query]), datasets[dataset]
    )
    collection_type = list if query in ORDERED_QUERIES else Counter
    assert columns == expected_columns
    assert collection_type(to_hashable_rows(rows)) == collection_type(
        to_hashable_rows(expected_rows)
    )
