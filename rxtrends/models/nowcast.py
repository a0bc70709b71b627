"""Estimate final totals for recent months, correcting for late-arriving data.

Rows keep arriving for over a year, so recent months are undercounted and look like a decline.
Each settled month provides a growth factor from a cohort's total at a given age to its final total.
A recent month is scaled by the median factor for its age, and the spread of the factors gives a
prediction interval. Age is measured in days since a month's first rows arrived.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    get,
    lit,
    median,
    reverse,
    size,
    sort_array,
    to_date,
)

from rxtrends.functions.months import ON_TIME_DAYS
from rxtrends.functions.numbers import share, sum_or_zero
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.series import items_by_cohort
from rxtrends.session import checkpointed

# A month is considered settled (complete) fourteen months after its first rows arrive.
SETTLED_DAYS = 425


def _arrivals(df: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    """Sum items per cohort, month and arrival ``day``, and add each month's ``first_day``."""
    dated_df = df.withColumn("day", to_date("received_at"))
    totals = items_by_cohort(dated_df, cohorts, by=("month", "day"))
    return totals.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("month"))
    )


def _estimate_growth_factors(
    recent_totals: DataFrame, settled_arrivals: DataFrame, coverage: float
) -> DataFrame:
    """Estimate ``low``, median (``usual``) and ``high`` growth per cohort and age of a recent month.

    The bounds are order statistics of the settled months' factors that contain a new month's factor
    with probability at least ``coverage``. They are null if there are too few settled months. The
    number of calendar dates bounds the size of both sides of the join.
    """
    received_by_age = datediff("day", "first_day") <= col("age_days")
    growth = share(
        sum_or_zero("items"), sum_or_zero("items", where=received_by_age)
    ).alias("growth")
    tail_rank = floor(F.round((size("factors") + 1) * (1 - coverage) / 2, 9)).cast(
        "int"
    )
    return (
        settled_arrivals.drop("age_days")
        .join(recent_totals.select("cohort", "age_days").distinct(), "cohort")
        .groupBy("cohort", "age_days", "month")
        .agg(growth)
        .groupBy("cohort", "age_days")
        .agg(median("growth"), sort_array(collect_list("growth")))
        .toDF("cohort", "age_days", "usual", "factors")
        .withColumn("low", get("factors", tail_rank - 1))
        .withColumn("high", get(reverse("factors"), tail_rank - 1))
    )


def nowcast(
    df: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    as_of: date | None = None,
    settled_days: int = SETTLED_DAYS,
    coverage: float = 0.9,
) -> DataFrame:
    """Nowcast each cohort's unsettled months from data received up to and including ``as_of``.

    ``as_of`` defaults to the last on-time day for the latest extract. Only rows received by then
    contribute to ``received_items``, ``nowcast_items`` and its prediction interval, whose coverage
    probability is ``coverage``. ``final_items`` includes all rows, so an earlier ``as_of`` gives a
    backtest.
    """
    arrivals = checkpointed(_arrivals(df, cohorts))
    cutoff_date = lit(
        as_of or arrivals.agg(date_add(F.max("first_day"), ON_TIME_DAYS)).first()[0]
    )
    arrivals_with_age = arrivals.withColumn(
        "age_days", datediff(cutoff_date, "first_day")
    )
    age = col("age_days")
    is_received = col("day") <= cutoff_date
    recent_totals = (
        arrivals_with_age.where(age.between(0, settled_days - 1))
        .groupBy("cohort", "month", age)
        .agg(
            sum_or_zero("items", where=is_received).alias("received_items"),
            sum_or_zero("items").alias("final_items"),
        )
    )
    growth_factors = _estimate_growth_factors(
        recent_totals,
        arrivals_with_age.where(is_received & (age >= settled_days)),
        coverage,
    )
    factor_cols = {
        "nowcast_items": "usual",
        "nowcast_low": "low",
        "nowcast_high": "high",
    }
    return recent_totals.join(growth_factors, ["cohort", "age_days"], "left").select(
        *recent_totals.columns,
        *(
            (col("received_items") * col(factor_col)).alias(name)
            for name, factor_col in factor_cols.items()
        ),
    )
