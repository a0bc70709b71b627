"""Reshape series by calendar month and year for seasonal comparison."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    month,
    monthname,
    sort_array,
    trunc,
    when,
)

from rxtrends.functions.months import month_abbreviation
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.session import create_local_dataframe

# Fixed year columns for the predefined matrices, so their schema does not depend on the data.
REPORT_YEARS = range(2014, 2024)

# Pandemic years, which are available in charts but hidden by default.
HIDDEN_YEARS = (2020, 2021)


def _get_distinct_years(series: DataFrame) -> list[int]:
    """Return the sorted distinct years in ``series``, or ``REPORT_YEARS`` if there are none."""
    return series.agg(sort_array(collect_set(F.year("date")))).first()[0] or list(
        REPORT_YEARS
    )


def pivot_month_by_year(
    df: DataFrame,
    key: str,
    value_col: str,
    years: Iterable[int] = REPORT_YEARS,
    agg_func: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Pivot to one row per ``key`` and calendar month, with a ``yYYYY`` column per given year.

    ``agg_func`` aggregates ``value_col`` within each ``month``; cells without rows are null.
    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    years = sorted(years)
    year, measure = col("year"), col(value_col)
    year_aggs = {f"y{y}": agg_func(when(year == y, measure)) for y in years}
    return (
        df.select(
            key,
            value_col,
            F.year("month").alias("year"),
            month("month").alias("month_num"),
        )
        .where(year.isin(years))
        .groupBy(key, "month_num")
        .agg(*(column.alias(name) for name, column in year_aggs.items()))
        .select(
            key,
            "month_num",
            month_abbreviation("month_num").alias("months"),
            *year_aggs,
        )
    )


def seasonal_matrix(
    series: DataFrame,
    value_col: str = "items_per_1000",
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Pivot each cohort's series to a matrix with rows January to December and a column per year.

    ``years`` defaults to all years in the data. This only reshapes: a duplicate month within a
    cohort fails the job instead of being summed.
    """
    years = years or _get_distinct_years(series)
    error_msg = concat_ws(" ", lit("A series holds a month twice:"), "cohort", "month")
    monthly = (
        series.groupBy("cohort", trunc("date", "month").alias("month"))
        .agg(F.max(value_col).alias(value_col), count("*").alias("copies"))
        .where(assert_true(col("copies") == 1, error_msg).isNull())
    )
    return pivot_month_by_year(monthly, "cohort", value_col, years, F.max).orderBy(
        "cohort", "month_num"
    )


def seasonal_lines(
    series: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    hidden_years: Iterable[int] = HIDDEN_YEARS,
) -> DataFrame:
    """Return chart data for each cohort, with one line of monthly rates per year."""
    cohort_metadata = create_local_dataframe(
        series.sparkSession,
        [
            (cohort.id, cohort.title, cohort.filter_text, cohort.url)
            for cohort in cohorts
        ],
        "cohort string, title string, filter_text string, url string",
    )
    return series.join(cohort_metadata, "cohort").select(
        "cohort",
        F.year("date").alias("year"),
        month("date").alias("month_num"),
        monthname("date").alias("months"),
        "items_per_1000",
        (~F.year("date").isin(list(hidden_years))).alias("visible"),
        "title",
        "url",
        "filter_text",
    )
