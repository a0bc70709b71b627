"""Test every built-in query against empty input tables."""

import pytest

from rxtrends import schemas
from rxtrends.commands import discover_queries
from tests.awkward import write_tables

QUERIES = discover_queries()
QUERIES_REQUIRING_LABELS = ["liquid_form_classifier", "learned_liquid_series"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(tables_dir, {name: [] for name in schemas.INPUT_TABLES})
    return str(tables_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {"check_month_sources", *QUERIES_REQUIRING_LABELS})
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_all_months_are_missing_without_source_files(spark, empty_dir):
    status_counts_df = (
        QUERIES["check_month_sources"](spark, empty_dir).groupBy("status").count()
    )
    assert status_counts_df.collect() == [("missing", 122)]


@pytest.mark.parametrize("name", QUERIES_REQUIRING_LABELS)
def test_classifier_raises_without_labels(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no labelled descriptions"):
        QUERIES[name](spark, empty_dir)
