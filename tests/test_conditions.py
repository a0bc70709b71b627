"""Test cohorts defined by SQL filters against SQLite, whose dialect the filters follow.

The invalid and malicious filters are synthetic.
"""

import re
import sqlite3
from contextlib import closing, suppress

import pytest

from rxtrends import schemas
from rxtrends.dataset import Dataset
from rxtrends.operators.conditions import (
    FACT_COLUMNS,
    FILTER_COLUMNS,
    screen_definitions,
)
from rxtrends.operators.queries import condition_cohort_series
from rxtrends.plans.queries import EXAMPLE_CONDITIONS, renew_saved_cohorts
from rxtrends.session import create_local_dataframe
from tests.support import make_prescribing_df, raw_row, collect_sorted_tuples


def screen_conditions(spark, *conditions):
    rows = [
        (f"c{index}", None, None, condition)
        for index, condition in enumerate(conditions)
    ]
    return screen_definitions(
        create_local_dataframe(spark, rows, schemas.INPUT_TABLES["cohort_defs"])
    )


def search(pattern, text):
    return None if text is None else bool(re.search(pattern, text))


def query_sqlite_series(dataset, columns, conditions):
    """Return ``(name, month, items)`` rows for each condition SQLite accepts on ``columns``."""
    sqlite_types = {name: "REAL" for name in columns} | {
        "items": "INTEGER",
        "month": "TEXT",
    }
    sqlite_types |= {name: "TEXT" for name in columns if name.startswith("bnf_")}
    spark_types = {"REAL": "double", "INTEGER": "bigint", "TEXT": "string"}
    facts_df = dataset.facts().selectExpr(
        *(f"{spark_types[dtype]}({name})" for name, dtype in sqlite_types.items())
    )
    expected = []
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.create_function("regexp", 2, search)
        conn.execute(
            f"CREATE TABLE facts ({', '.join(map(' '.join, sqlite_types.items()))})"
        )
        insert_sql = f"INSERT INTO facts VALUES ({', '.join('?' * len(sqlite_types))})"
        conn.executemany(insert_sql, facts_df.collect())
        for name, condition in conditions.items():
            query = f"SELECT month, sum(items) FROM facts WHERE {condition} GROUP BY 1"
            with suppress(sqlite3.Error):
                expected += [(name, *row) for row in conn.execute(query)]
    return sorted(expected)


@pytest.mark.parametrize(
    ("query", "columns", "further"),
    [
        (condition_cohort_series, FILTER_COLUMNS, {}),
        (renew_saved_cohorts, FACT_COLUMNS, EXAMPLE_CONDITIONS),
    ],
)
def test_series_match_sqlite(spark, data_dir, query, columns, further):
    dataset = Dataset(spark, data_dir)
    conditions = dict(
        dataset.table("cohort_defs").select("filename", "condition_sql").collect()
    )
    expected = query_sqlite_series(dataset, columns, conditions | further)
    series_df = query(spark, data_dir)
    actual_df = series_df.selectExpr(series_df.columns[0], "string(date)", "items")
    assert expected and collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize(
    "condition",
    [
        None,
        "",
        "bnf_code",
        "bnf_code = 'open",
        "items > 3",
        "bnf_name regexp '['",
        "bnf_name regexp bnf_code",
        "bnf_code = 'a') OR (bnf_code = 'b'",
        "bnf_code AND bnf_name = 'a'",
        "NOT bnf_code",
        "bnf_code = true",
        "(bnf_code = 'a') = bnf_name",
        "bnf_code = 'a' bnf_name",
        "bnf_code = 'a' 'b'",
        "bnf_code = 'a' OR",
        "raise_error('x') IS NULL",
        "length(bnf_code) = bnf_name",
        "lower(bnf_code) + 1 > 2",
        "substr(bnf_code, bnf_name) = 'a'",
        "substr(bnf_code, 99999999999) = 'a'",
        "bnf_code = 'a' -- ",
        "bnf_code IN (SELECT '05')",
        "bnf_code = '05'; DROP TABLE prescriptions",
    ],
)
def test_invalid_condition_is_logged_without_rejecting_valid_conditions(
    spark, condition, caplog
):
    accepted, rejected = screen_conditions(spark, condition, "bnf_code = '05'")
    assert [cohort.id for cohort in accepted] == ["c1"]
    assert list(rejected) == ["c0"] and rejected["c0"] in caplog.messages[-1]


@pytest.mark.parametrize(
    "name", ["it's", "a\\n", "${spark.master}", "x LIKE 'y'", "--", "50\n%"]
)
def test_string_literals_are_preserved(spark, name):
    escaped = name.replace("'", "''")
    (cohort,), _ = screen_conditions(
        spark, f"bnf_name = '{escaped}' AND bnf_name LIKE '{escaped}'"
    )
    df = make_prescribing_df(spark, [raw_row(bnf_description=name), raw_row()])
    assert collect_sorted_tuples(df.where(cohort.predicate()), "bnf_name") == [(name,)]
