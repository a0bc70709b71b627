"""Monthly cohort time series of items and items per 1,000 people."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from rxtrends.functions.numbers import per_1000
from rxtrends.operators.cohorts import (
    STANDARD_COHORTS,
    Cohort,
    get_unique_cohort_ids,
    build_pushdown_filter,
    tag_cohorts,
)
from rxtrends.operators.population import join_population
from rxtrends.operators.rollup import with_hierarchy
from rxtrends.session import checkpointed

# Batch size at which the cohort filters still fit in a single codegen unit.
COHORTS_PER_PASS = 100


def monthly_items(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Return ``(month, items)`` for one cohort. Months without matches are not zero-filled."""
    return (
        df.where(cohort.predicate()).groupBy("month").agg(F.sum("items").alias("items"))
    )


def items_by_cohort(
    df: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    by: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute ``(cohort, *by, items)`` for any number of cohorts in a single scan.

    Rows are pre-aggregated by drug before tagging, so pattern matching and fan-out happen
    once per drug and group, regardless of how many practices prescribed it.
    """
    grouped = df.where(build_pushdown_filter(cohorts)).groupBy(
        *by, "bnf_code", "bnf_name"
    )
    return _sum_by_cohort(
        with_hierarchy(grouped.agg(F.sum("items").alias("items"))), cohorts, by
    )


def _sum_by_cohort(
    totals: DataFrame, cohorts: Sequence[Cohort], by: Sequence[str]
) -> DataFrame:
    if len(get_unique_cohort_ids(cohorts)) > COHORTS_PER_PASS:
        totals = checkpointed(totals)
    batches = (
        tag_cohorts(totals, cohorts[start : start + COHORTS_PER_PASS])
        for start in range(0, len(cohorts) or 1, COHORTS_PER_PASS)
    )
    tagged = reduce(DataFrame.unionByName, batches)
    return tagged.groupBy("cohort", *by).agg(F.sum("items").alias("items"))


def to_rate_series(totals: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, date, items, items_per_1000)`` from monthly totals with their population."""
    return totals.select(
        *keys,
        col("month").alias("date"),
        "items",
        per_1000("items").alias("items_per_1000")
    )


def single_cohort_series(
    df: DataFrame, population: DataFrame, cohort: Cohort
) -> DataFrame:
    """One cohort's ``(date, items, items_per_1000)`` in date order."""
    return to_rate_series(
        join_population(monthly_items(df, cohort), population)
    ).orderBy("date")


def cohort_series(
    df: DataFrame, population: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """``(cohort, date, items, items_per_1000)`` from practice-level or rolled-up rows."""
    return to_rate_series(
        join_population(items_by_cohort(df, cohorts), population), "cohort"
    )


def series_from_facts(
    facts: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Compute cohort series from the fact table. Conditions may reference any fact column."""
    return to_rate_series(
        _sum_by_cohort(facts, cohorts, by=("month", "population")), "cohort"
    )


def with_ordinal(series: DataFrame) -> DataFrame:
    """Add ``idx``, a zero-based row number within each cohort, ordered by date."""
    row_index = row_number().over(Window.partitionBy("cohort").orderBy("date")) - 1
    return series.select(
        "cohort", row_index.cast("long").alias("idx"), "date", "items", "items_per_1000"
    )
