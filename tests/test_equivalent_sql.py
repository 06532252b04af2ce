"""Tests that each query with a SQL equivalent matches DuckDB's result for that SQL."""

from functools import partial

import pytest

from tests.support import assert_matches_sql, run_checks_concurrently, connect_duckdb
from tillbook.catalog import load_equivalent_sql, get_builtin_queries

QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if load_equivalent_sql(query)
}


@pytest.fixture(scope="session")
def mismatches(spark, data_dir):
    def check_query(query):
        assert_matches_sql(query(spark, data_dir), data_dir, load_equivalent_sql(query))

    return run_checks_concurrently(
        {name: partial(check_query, query) for name, query in QUERIES.items()}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(mismatches, name):
    if mismatches[name]:
        raise mismatches[name]


def test_equivalent_sql_results_are_not_empty(sample_dir, awkward_dir):
    for folder in sample_dir, awkward_dir:
        connection = connect_duckdb(folder)
        for name, query in QUERIES.items():
            assert connection.sql(load_equivalent_sql(query)).fetchall(), name
