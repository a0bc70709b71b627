"""Year-ahead item forecasts for every node of the drug hierarchy, reconciled bottom-up."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rxtrends.functions.bnf import explode_ancestors
from rxtrends.functions.months import (
    in_months,
    month_array,
    month_index,
    month_range,
    shift_month,
)
from rxtrends.functions.numbers import safe_divide, share
from rxtrends.operators.totals import (
    chemical_totals,
    get_distinct_months,
    zero_fill_months,
)
from rxtrends.session import checkpointed

LEVELS = ["all", "chapter", "section", "chemical"]

# Half-life of the exponential weights used to estimate a chemical's current level.
HALF_LIFE_MONTHS = 6


def _with_seasonal_index(history: DataFrame) -> DataFrame:
    """Add the seasonal ``index``: each calendar month's pooled ratio to the annual mean.

    Ratios are shrunk towards 1 by the fraction of their variance attributable to noise, so a
    rarely prescribed chemical gets a flat profile rather than a noisy one.
    """
    chemical_window = Window.partitionBy("chemical")
    year_window = Window.partitionBy("chemical", floor(col("age") / 12))
    month_window = Window.partitionBy("chemical", "month_num")
    observed_ratio = share("items", "year_mean")
    seasonal_ratio = col("usual")
    noise_variance = share(
        F.sum(F.pow(observed_ratio - seasonal_ratio, 2)).over(chemical_window),
        count(observed_ratio).over(chemical_window) - 12,
    )
    seasonal_variance = (
        F.sum(when(observed_ratio.isNotNull(), F.pow(seasonal_ratio - 1, 2))).over(
            chemical_window
        )
        / 11
    )
    seasonal_weight = greatest(1 - share(noise_variance, seasonal_variance), lit(0.0))
    pooled_ratio = share(
        F.sum("items").over(month_window), F.sum("year_mean").over(month_window)
    )
    return (
        history.withColumn("year_mean", avg("items").over(year_window))
        .withColumn("usual", coalesce(pooled_ratio, lit(1.0)))
        .withColumn("index", 1 + seasonal_weight * (seasonal_ratio - 1))
    )


def forecast_chemicals(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return ``(chemical, month, forecast_items)`` for ``months`` from zero-filled monthly items.

    The forecast is the recent, seasonally adjusted level times the month's seasonal index. A
    transient spike at the very end of the history is therefore partly carried forward.
    """
    age = F.max(month_index()).over(Window.partitionBy("chemical")) - month_index()
    prepared_history = history.withColumns(
        {"age": age, "month_num": F.month("month"), "items": greatest("items", lit(0))}
    )
    weight = F.pow(0.5, col("age") / HALF_LIFE_MONTHS)
    seasonal_index = coalesce(try_element_at("indices", F.month("month")), lit(1.0))
    return (
        _with_seasonal_index(prepared_history)
        .groupBy("chemical")
        .agg(
            safe_divide(
                F.sum(weight * col("items")), F.sum(weight * col("index"))
            ).alias("recent"),
            map_from_entries(collect_set(struct("month_num", "index"))).alias(
                "indices"
            ),
        )
        .withColumn("month", explode(month_array(months)))
        .select(
            "chemical",
            "month",
            zeroifnull(col("recent") * seasonal_index).alias("forecast_items"),
        )
    )


def reconciled_forecast(
    df: DataFrame, hold_out: int = 12, horizon: int = 12
) -> DataFrame:
    """Return ``(level, code, month, forecast_items)`` for ``horizon`` months after training ends.

    The last ``hold_out`` calendar months are excluded from training, so the defaults give a backtest
    and ``hold_out=0`` a true forecast. Each parent node is the sum of its chemicals' forecasts.
    """
    totals = checkpointed(chemical_totals(df))
    available_months = get_distinct_months(totals)
    forecast_start = (
        shift_month(available_months[-1], 1 - hold_out)
        if available_months
        else date.min
    )
    training_months = [month for month in available_months if month < forecast_start]
    history = zero_fill_months(
        totals.where(in_months(training_months)), "chemical", training_months
    )
    return (
        forecast_chemicals(
            history,
            month_range(forecast_start, shift_month(forecast_start, horizon - 1)),
        )
        .select("*", explode_ancestors("chemical", LEVELS))
        .groupBy("level", "code", "month")
        .agg(F.sum("forecast_items").alias("forecast_items"))
    )
