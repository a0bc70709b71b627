"""Analyse prescribing costs and the drivers of cost changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, when, year

from rxtrends import schemas
from rxtrends.functions.bnf import code_at_level
from rxtrends.functions.months import month_index
from rxtrends.functions.numbers import per_1000, safe_divide, share, sum_or_zero
from rxtrends.operators.population import join_population
from rxtrends.operators.totals import explode_with_prior_period, filter_coded_rows


def _sum_amount(measure: str, where: Column | None = None) -> Column:
    return sum_or_zero(measure, where).cast(schemas.AMOUNT_TOTAL)


def _compute_unit_prices(rows: DataFrame, period: Column | str) -> DataFrame:
    """Compute totals and unit price per code and period from rows with positive cost and quantity."""
    return (
        filter_coded_rows(rows)
        .where((col("net_cost") > 0) & (col("quantity") > 0))
        .groupBy("bnf_code", period)
        .agg(
            _sum_amount("net_cost").alias("net_cost"),
            _sum_amount("quantity").alias("quantity"),
        )
        .withColumn("unit_price", safe_divide("net_cost", "quantity"))
    )


def annual_spend(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Compute annual spend per 1,000 people, cost per item and share of list cost paid by section.

    Partial years are not annualised; use ``months_seen`` to identify them.
    """
    aggregations = [
        sum_or_zero("items").alias("items"),
        _sum_amount("net_cost").alias("net_cost"),
        _sum_amount("actual_cost").alias("actual_cost"),
    ]
    monthly_totals = (
        filter_coded_rows(rows).groupBy("bnf_section_code", "month").agg(*aggregations)
    )
    return (
        join_population(monthly_totals, population)
        .groupBy("bnf_section_code", "year", "population")
        .agg(count("*").cast("int").alias("months_seen"), *aggregations)
        .withColumns(
            {
                "spend_per_1000": per_1000("actual_cost"),
                "cost_per_item": share("actual_cost", "items"),
                "paid_share": share("actual_cost", "net_cost"),
            }
        )
        .drop("population")
    )


def price_volume_split(rows: DataFrame) -> DataFrame:
    """Split each section's annual list cost change into volume, price, new and dropped codes.

    For codes present in both years, the Laspeyres ``volume_index`` times the Paasche
    ``price_index`` equals the ratio of current to prior-year cost.
    """
    is_prior = col("is_prior")
    has_current = col("net_cost").isNotNull()
    has_prior = col("prior_net_cost").isNotNull()
    cost_at_prior_prices = F.sum(col("quantity").cast("double") * col("prior_price"))
    yearly_prices = _compute_unit_prices(rows, year("month").alias("year"))
    return (
        explode_with_prior_period(yearly_prices, "year", col("year") + 1)
        .groupBy("bnf_code", "year")
        .agg(
            F.max(when(~is_prior, col("net_cost"))).alias("net_cost"),
            F.max(when(~is_prior, col("quantity"))).alias("quantity"),
            F.max(when(is_prior, col("net_cost"))).alias("prior_net_cost"),
            F.max(when(is_prior, col("unit_price"))).alias("prior_price"),
        )
        .groupBy(code_at_level("section").alias("bnf_section_code"), "year")
        .agg(
            _sum_amount("net_cost").alias("net_cost"),
            _sum_amount("prior_net_cost").alias("prior_net_cost"),
            _sum_amount("net_cost", where=~has_prior).alias("new_cost"),
            _sum_amount("prior_net_cost", where=~has_current).alias("dropped_cost"),
            safe_divide(
                cost_at_prior_prices, _sum_amount("prior_net_cost", where=has_current)
            ).alias("volume_index"),
            safe_divide(
                _sum_amount("net_cost", where=has_prior), cost_at_prior_prices
            ).alias("price_index"),
        )
        .where((col("net_cost") > 0) & (col("prior_net_cost") > 0))
    )


def unit_price_spikes(
    rows: DataFrame, factor: float = 2.0, min_months: int = 6
) -> DataFrame:
    """Find months in which a code's unit price exceeds ``factor`` times its baseline price.

    The baseline is the median over the preceding 12 months, at least ``min_months`` of which must
    have a price. Price spikes can indicate a supply shortage.
    """
    trailing_window = (
        Window.partitionBy("bnf_code").orderBy("position").rangeBetween(-12, -1)
    )
    median = percentile("unit_price", 0.5).over(trailing_window)
    price = col("unit_price")
    baseline_price = col("usual_price")
    excess_cost = (price - baseline_price) * col("quantity").cast("double")
    return (
        _compute_unit_prices(rows, "month")
        .withColumn("position", month_index())
        .withColumn(
            "usual_price", when(count("*").over(trailing_window) >= min_months, median)
        )
        .where(price > factor * baseline_price)
        .select(
            "bnf_code",
            "month",
            "quantity",
            price,
            baseline_price,
            excess_cost.alias("excess_cost"),
        )
    )
