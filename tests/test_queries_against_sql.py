"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from rxtrends.commands import QUERY_PACKAGES
from rxtrends.expected import expected_sql, list_expected_queries
from tests.support import assert_matches_sql

SQL_QUERY_PARAMS = [
    pytest.param(f"rxtrends.{package}", name, id=name)
    for package in QUERY_PACKAGES
    for name in list_expected_queries(f"rxtrends.{package}")
]


@pytest.mark.parametrize(("package", "name"), SQL_QUERY_PARAMS)
def test_query_matches_reference_sql(spark, data_dir, awkward_dir, package, name):
    query = getattr(import_module(f"{package}.queries"), name)
    # Only the edge-case tables contain a chemical launch. Sample candidates are new codes or rare.
    expect_rows = name != "new_chemical_uptake" or data_dir == awkward_dir
    assert_matches_sql(
        query(spark, data_dir), data_dir, expected_sql(package, name), expect_rows
    )
