"""Helpers for building small inputs and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxtrends import schemas
from rxtrends.operators.rollup import prepare_prescribing_rows
from rxtrends.session import create_local_dataframe

REISSUES_SCHEMA = schemas.INPUT_TABLES["epd_reissues"]
EXTRACT_HEADER = (
    "PRACTICE_CODE,BNF_CODE,BNF_CHAPTER_PLUS_CODE,BNF_DESCRIPTION,"
    "ITEMS,NIC,ACTUAL_COST,TOTAL_QUANTITY"
)


def month(year_month):
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def raw_row(when="2019-01", **changes):
    """Build a default raw row for amoxicillin capsules, overriding fields with ``changes``."""
    row = {
        "month": month(when) if isinstance(when, str) else when,
        "regional_office_code": "RG1",
        "pco_code": "Q01",
        "practice_code": "Y01",
        "bnf_code": "0501013B0AAABAB",
        "bnf_chapter_plus_code": "05: Infections",
        "bnf_description": "Amoxicillin 500mg capsules",
        "items": 1,
        "nic": 2,
        "actual_cost": 3,
        "total_quantity": 4,
        "received_at": datetime(2024, 6, 1),
        "issue_no": 1,
        **changes,
    }
    decimal_columns = (
        name
        for name in ("nic", "actual_cost", "total_quantity")
        if row[name] is not None
    )
    return row | {name: Decimal(str(row[name])) for name in decimal_columns}


def make_raw_df(spark, rows, schema=schemas.RAW):
    return create_local_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def make_prescribing_df(spark, rows):
    return prepare_prescribing_rows(make_raw_df(spark, rows))


def make_population_df(spark, population_by_year):
    return create_local_dataframe(spark, population_by_year.items(), schemas.POPULATION)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def assert_matches_sql(df, data_dir, query, has_rows=True):
    """Assert that ``df`` matches the DuckDB query's schema and rows, within float tolerance."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected) and bool(len(actual)) == has_rows
    actual_columns = _sorted_columns(actual)
    expected_columns = _sorted_columns(expected)
    if actual_columns != expected_columns:
        assert_rows_close(
            _columns_to_rows(actual_columns), _columns_to_rows(expected_columns)
        )


def _sorted_columns(table):
    """Return the table's columns, with rows sorted by non-float columns and then float columns."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).columns


def _columns_to_rows(columns):
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_close(actual, expected, abs_tol=1e-12):
    """Assert that two non-empty row sequences match in order, within float tolerance."""

    def is_close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
        return a == b

    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(is_close(*pair) for pair in pairs), (actual_row, expected_row)


def read_prescribing_rows(data_dir):
    """Read raw rows into pandas, excluding practice codes that are null or end in 998."""
    raw = pq.read_table(Path(data_dir, "epd_raw.parquet")).to_pandas()
    rows = raw.dropna(subset="practice_code")
    return rows[~rows.practice_code.str.endswith("998")]


def read_coded_rows(data_dir):
    """Read prescribing rows with a BNF code, fill null items with 0 and add derived columns."""
    rows = read_prescribing_rows(data_dir).dropna(subset="bnf_code")
    return rows.assign(
        items=rows["items"].fillna(0).astype(int),
        chemical=rows.bnf_code.map(lambda code: code[:9].encode().upper().decode()),
        chapter=rows.bnf_code.str[:2],
        year=[when.year for when in rows.month],
        month_num=[when.month for when in rows.month],
    )


def get_file_stats(directory):
    """Return the size and modification time of every file under ``directory``."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def write_landing_extract(landing_dir, name, *lines, header=EXTRACT_HEADER):
    """Write a CSV extract into a landing directory."""
    path = Path(landing_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), "utf-8")
    return path


def extract_line(
    items, practice="Y01", code="0501013B0AAABAB", name="Amoxicillin oral suspension"
):
    """Build a valid CSV line matching ``EXTRACT_HEADER``."""
    return f"{practice},{code},05: Infections,{name},{items},1.5,1.25,10"


def write_population_release(path, estimates):
    """Write a population release CSV from England's (year, population) ``estimates``."""
    header_lines = ['"Title","x"', '"CDID","UKPOP","ENPOP"', *['"Note","a, b",""'] * 5]
    data_lines = [f'"{year}","1","{population}"' for year, population in estimates]
    Path(path).write_text("\n".join(header_lines + data_lines) + "\n")
    return str(path)
