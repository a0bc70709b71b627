"""Per-chemical models of monthly time series.

The regressions have closed-form solutions, so built-in aggregates fit all chemicals at once.
"""

from fractions import Fraction
from math import tau

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    cos,
    count,
    count_if,
    covar_pop,
    get,
    hypot,
    inline_outer,
    lit,
    month,
    sequence,
    sin,
    size,
    transform,
    var_pop,
    when,
    year,
)

from rxtrends.algorithms.segmentation import segment_series
from rxtrends.functions.months import BASELINE_YEARS, in_years, month_array, month_index
from rxtrends.functions.numbers import per_1000, safe_divide
from rxtrends.operators.population import join_population
from rxtrends.operators.totals import (
    chemical_totals,
    get_distinct_months,
    collect_dense_series,
    zero_fill_months,
)
from rxtrends.session import checkpointed

# The first year after the pandemic's restrictions.
RECOVERY_YEAR = 2022

# Fitted values within this tolerance of the maximum are tied for the peak.
_PEAK_TOLERANCE = 1e-6


def forecast_counterfactual_rates(
    df: DataFrame,
    population: DataFrame,
    baseline: range = BASELINE_YEARS,
    min_months: int = 24,
) -> DataFrame:
    """Return each chemical's observed and counterfactual rates after the baseline years.

    Fits least squares with an intercept per calendar month and a shared slope, for chemicals with
    data in at least ``min_months`` baseline months. The slope is estimated after centring time and
    rate within each calendar month.
    """
    totals = checkpointed(join_population(chemical_totals(df), population))
    is_baseline = in_years(baseline)
    chemical_window = Window.partitionBy("chemical")
    month_window = Window.partitionBy("chemical", month("month"))
    eligible_totals = totals.withColumn(
        "seen", count_if(is_baseline).over(chemical_window)
    ).where(col("seen") >= min_months)
    rate = col("items_per_1000")
    elapsed = col("elapsed")
    slope = safe_divide(
        F.sum(when(is_baseline, elapsed * (rate - col("usual")))).over(chemical_window),
        F.sum(when(is_baseline, elapsed * elapsed)).over(chemical_window),
    )
    return (
        join_population(
            zero_fill_months(eligible_totals, "chemical", get_distinct_months(totals)),
            population,
        )
        .withColumn("items_per_1000", per_1000("items"))
        .withColumns(
            {
                "usual": avg(when(is_baseline, rate)).over(month_window),
                "elapsed": month_index()
                - avg(when(is_baseline, month_index())).over(month_window),
            }
        )
        .withColumn("expected_per_1000", col("usual") + slope * elapsed)
        .where(col("year") > baseline[-1])
        .select("chemical", "month", "items_per_1000", "expected_per_1000")
    )


def _month_angle(month_num: Column) -> Column:
    return (month_num - 1) * (tau / 12)


def _harmonic_fit_aggregates() -> list[Column]:
    """Return aggregates for ``level``, ``a`` and ``b`` (Cramer's rule on the normal equations)."""
    var_cos = var_pop("cos")
    var_sin = var_pop("sin")
    cov_cos_sin = covar_pop("cos", "sin")
    cov_cos_items = covar_pop("cos", "items")
    cov_sin_items = covar_pop("sin", "items")
    determinant = var_cos * var_sin - cov_cos_sin * cov_cos_sin
    a = safe_divide(cov_cos_items * var_sin - cov_sin_items * cov_cos_sin, determinant)
    b = safe_divide(cov_sin_items * var_cos - cov_cos_items * cov_cos_sin, determinant)
    level = avg("items") - a * avg("cos") - b * avg("sin")
    return [level.alias("level"), a.alias("a"), b.alias("b")]


def _evaluate_harmonic(month_num: Column) -> Column:
    return col("a") * cos(_month_angle(month_num)) + col("b") * sin(
        _month_angle(month_num)
    )


def compute_cycle_shift(df: DataFrame) -> DataFrame:
    """Return each chemical's seasonal level, amplitude and peak before and after the pandemic.

    Fits the harmonic regression ``level + a cos(x) + b sin(x)`` by least squares for each period
    in which the chemical occurs in all twelve calendar months.
    """
    is_post_pandemic = year("month") >= RECOVERY_YEAR
    period = when(in_years(BASELINE_YEARS), "before").when(is_post_pandemic, "after")
    x = _month_angle(month("month"))
    is_peak = transform(
        "waves", lambda value: value >= array_max("waves") - _PEAK_TOLERANCE
    )
    return (
        chemical_totals(df)
        .withColumns({"period": period, "cos": cos(x), "sin": sin(x)})
        .where(col("period").isNotNull())
        .groupBy("chemical", "period")
        .agg(
            count("*").cast("int").alias("points"),
            size(collect_set(month("month"))).alias("calendar_months"),
            *_harmonic_fit_aggregates(),
        )
        .where(col("calendar_months") == 12)
        .withColumn("waves", transform(sequence(lit(1), lit(12)), _evaluate_harmonic))
        .select(
            "chemical",
            "period",
            "points",
            "level",
            hypot("a", "b").alias("amplitude"),
            array_position(is_peak, True).cast("int").alias("peak_month"),
        )
    )


def segment_by_level_shifts(
    df: DataFrame, min_points: int = 12, min_saving: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Segment each chemical's series at persistent level shifts, such as a product launch.

    Series cover the months that have an extract, zero-filled where the chemical is absent. See
    :func:`rxtrends.algorithms.segmentation.find_segment_starts` for the split criterion.
    """
    totals = checkpointed(chemical_totals(df))
    available_months = get_distinct_months(totals)
    months = month_array(available_months)
    start = col("start")
    return (
        collect_dense_series(totals, "chemical", available_months)
        .select(
            "chemical", inline_outer(segment_series("series", min_points, min_saving))
        )
        .select(
            "chemical",
            get(months, start).alias("first_month"),
            get(months, start + col("points") - 1).alias("last_month"),
            "points",
            col("mean").alias("mean_items"),
        )
    )
