"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql
from tillroll.cli import available_queries
from tillroll.queries.expected import build_expected_sql, has_expected_sql

QUERIES_WITH_EXPECTED_SQL = [
    query for name, query in available_queries().items() if has_expected_sql(name)
]


@pytest.mark.parametrize("query", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir), small_dir, build_expected_sql(query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, build_expected_sql(query.__name__)
    )
