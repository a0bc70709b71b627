"""Reference SQL for validating query results with DuckDB.

Each statement is stored in the ``sql`` folder of its query's package and reads the input tables as
views of the same name. It may use the CTEs defined in ``common.sql``.
"""

from importlib.resources import files


def list_expected_queries(package: str) -> list[str]:
    """Return the sorted names of a package's reference queries."""
    sql_dir = files(package) / "sql"
    paths = sql_dir.iterdir() if sql_dir.is_dir() else []
    return sorted(path.name.removesuffix(".sql") for path in paths)


def expected_sql(package: str, name: str, extra_ctes: str | None = None) -> str:
    """Load reference query ``name`` from ``package``, prepending the common CTEs and ``extra_ctes``."""
    ctes = [files("rxtrends").joinpath("common.sql").read_text("utf-8"), extra_ctes]
    statement = files(package).joinpath(f"sql/{name}.sql").read_text("utf-8")
    return f"WITH RECURSIVE {', '.join(filter(None, ctes))} SELECT * FROM ({statement})"
