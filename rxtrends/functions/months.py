"""Calendar arithmetic. A month is always represented by the date of its first day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    monthname,
)

# Pre-pandemic years used as the baseline for later prescribing.
BASELINE_YEARS = range(2014, 2020)

# A row is late if it arrives more than this many days after the first row for its month.
ON_TIME_DAYS = 14


def month_number(month: date) -> int:
    """Return the number of months since January of year 0. Python equivalent of :func:`month_index`."""
    return 12 * month.year + month.month - 1


def shift_month(month: date, num_months: int) -> date:
    """Add ``num_months`` to ``month``."""
    year, offset = divmod(month_number(month) + num_months, 12)
    return date(year, offset + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return every month from ``start`` to ``end``, inclusive."""
    span = month_number(end) - month_number(start)
    if span < 0:
        raise ValueError(
            f"The range starts in {start:%Y-%m}, after its end in {end:%Y-%m}"
        )
    return [shift_month(start, offset) for offset in range(span + 1)]


def month_index(month: Column | str = "month") -> Column:
    """Return the number of months since January of year 0, for differences and range frames."""
    return F.year(month) * 12 + F.month(month) - 1


def month_at(index_col: str) -> Column:
    """Convert a :func:`month_index` back to a date."""
    return make_date(floor(col(index_col) / 12), col(index_col) % 12 + 1, lit(1))


def month_key(month: Column | str = "month") -> Column:
    """Format a month as its extract name, ``EPD_YYYYMM``."""
    year_month = (F.year(month) * 100 + F.month(month)).cast("string")
    return concat(lit("EPD_"), lpad(year_month, 6, "0"))


def month_abbreviation(month_num: Column | str) -> Column:
    """Convert a month number (1 to 12) to its abbreviation (``Jan`` to ``Dec``)."""
    return monthname(make_date(lit(2000), month_num, lit(1)))


def season_year(month: Column | str = "month") -> Column:
    """Return the start year of a month's July-to-June season."""
    return F.year(add_months(month, -6))


def in_years(years: range, month_col: str = "month") -> Column:
    """Check whether a month is in ``years``. Compares dates to allow Parquet predicate pushdown."""
    return col(month_col).between(date(years[0], 1, 1), date(years[-1], 12, 31))


def _date_literals(months: Iterable[date]) -> str:
    """Format dates as SQL literals, which need one JVM call in total; ``lit`` needs several per date."""
    return ", ".join(f"DATE '{month.isoformat()}'" for month in months)


def in_months(months: Iterable[date], month_col: str = "month") -> Column:
    """Check whether a month is in ``months``."""
    dates_sql = _date_literals(months)
    return expr(f"{month_col} IN ({dates_sql})") if dates_sql else lit(False)


def month_array(months: Iterable[date]) -> Column:
    """Return ``months`` as an array literal."""
    return expr(f"array({_date_literals(months)})").cast("array<date>")
