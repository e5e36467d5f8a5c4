import pytest

from onemark.llm import queries
from onemark.statements import statement_for
from tests.test_statements import run_statement


@pytest.mark.parametrize(
    "job", [queries.nearest_vectors, queries.url_verdicts, queries.archive_round_trip]
)
def test_query_matches_reference_sql(spark, corpus, job):
    result_df = job(spark, corpus)
    expected_columns, expected_rows = run_statement(statement_for(job), corpus)
    assert result_df.columns == expected_columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected_rows)
