"""Monthly totals per drug or practice, used as input to most analyses.

After aggregation, a window or array over one drug or practice holds at most one entry per month,
regardless of skew in the raw data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from rxtrends.functions.bnf import code_at_level, is_antibacterial
from rxtrends.functions.months import month_array
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.functions.text import ascii_upper


def filter_coded_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``bnf_code``."""
    return df.where(col("bnf_code").isNotNull())


def code_totals(df: DataFrame) -> DataFrame:
    """Aggregate to ``(bnf_code, month, items)``, preserving code case. Null items count as 0."""
    return (
        filter_coded_rows(df)
        .groupBy("bnf_code", "month")
        .agg(sum_or_zero("items").alias("items"))
    )


def chemical_totals(
    df: DataFrame, by: Sequence[str] = ("month",), measures: Sequence[str] = ("items",)
) -> DataFrame:
    """Aggregate to ``(chemical, *by, *measures)``. Null measures count as 0.

    Case is normalised after pre-aggregation instead of on every raw row. The result is
    partitioned by chemical, so per-chemical windows and aggregations need no further shuffle.
    """
    sum_exprs = [sum_or_zero(measure).alias(measure) for measure in measures]
    return (
        filter_coded_rows(df)
        .groupBy(code_at_level("chemical").alias("chemical"), *by)
        .agg(*sum_exprs)
        .withColumn("chemical", ascii_upper("chemical"))
        .repartition("chemical")
        .groupBy("chemical", *by)
        .agg(*sum_exprs)
    )


def monthly_antibacterial_totals(df: DataFrame) -> DataFrame:
    """Sum antibacterial ``items`` per reported ``(practice_code, month)``, defaulting to 0."""
    items_sum = sum_or_zero("items", where=is_antibacterial()).alias("items")
    return filter_coded_rows(df).groupBy("practice_code", "month").agg(items_sum)


def get_distinct_months(df: DataFrame, month_col: str = "month") -> list[date]:
    """Return the sorted distinct months in ``df``."""
    return df.agg(sort_array(collect_set(month_col))).first()[0]


def collect_dense_series(
    totals: DataFrame, key: str, months: Sequence[date]
) -> DataFrame:
    """Return one row per ``key``, with a ``series`` array of items aligned to ``months``.

    Missing months are zero-filled, and ``months_seen`` counts the months with data.
    """
    by_month = map_from_entries(collect_list(struct("month", "items")))
    series = transform(month_array(months), lambda m: zeroifnull(col("by_month")[m]))
    return (
        totals.groupBy(key)
        .agg(by_month.alias("by_month"))
        .select(key, size("by_month").alias("months_seen"), series.alias("series"))
    )


def zero_fill_months(totals: DataFrame, key: str, months: Sequence[date]) -> DataFrame:
    """Return ``(key, month, items)`` for every ``key`` across ``months``, zero-filling gaps."""
    entries = arrays_zip(month_array(months), "series")
    return collect_dense_series(totals, key, months).select(
        key, inline(entries).alias("month", "items")
    )


def explode_with_prior_period(
    totals: DataFrame, period_col: str, next_period: Column
) -> DataFrame:
    """Emit each row for its own period and again for ``next_period``, flagged ``is_prior``.

    Grouping the result by period pairs current and prior values, like a full outer self-join but
    in a single pass over ``totals``.
    """
    periods = posexplode(array(col(period_col), next_period)).alias(
        "is_prior", period_col
    )
    other_cols = [name for name in totals.columns if name != period_col]
    return totals.select(*other_cols, periods).withColumn(
        "is_prior", col("is_prior") == 1
    )
