"""Analyse prescribing seasonality: peaks, decomposition and winter comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    lit,
    median,
    min_by,
    month,
    struct,
    when,
    year,
)

from rxtrends.functions.bnf import (
    STREP_A_CHEMICALS,
    extract_chemical_code,
    is_antibacterial,
    is_liquid,
)
from rxtrends.functions.months import month_index, season_year
from rxtrends.functions.numbers import share, sum_or_zero
from rxtrends.operators.totals import chemical_totals

WINTER_MONTHS = (12, 1, 2)

# Winters that ended before the pandemic, labelled by the year in which they start.
BASELINE_WINTERS = range(2014, 2019)


def season_peaks(rows: DataFrame) -> DataFrame:
    """Find the timing and size of each chemical's peak in each July-to-June season.

    ``peak_shift_months`` is the change in peak timing from the prior season; positive means later.
    """
    prior_season_window = (
        Window.partitionBy("chemical").orderBy("season_year").rangeBetween(-1, -1)
    )
    peak_index = month_index("peak_month")
    return (
        chemical_totals(rows)
        .groupBy("chemical", season_year().alias("season_year"))
        .agg(
            count("*").cast("int").alias("months_seen"),
            F.sum("items").alias("items"),
            min_by("month", struct(-col("items"), "month")).alias("peak_month"),
            F.max("items").alias("peak_items"),
        )
        .withColumn("peak_share", share("peak_items", "items"))
        .withColumn(
            "peak_shift_months",
            peak_index - first(peak_index).over(prior_season_window) - 12,
        )
    )


def decompose(rows: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition to each chemical's series.

    The trend is a centred 12-month moving average, and is null unless all 13 months in its window
    have data. The seasonal index is the mean ratio of items to trend for each calendar month.
    """
    chemical_window = Window.partitionBy("chemical").orderBy("position")
    window_13m = chemical_window.rangeBetween(-6, 6)
    window_11m = chemical_window.rangeBetween(-5, 5)
    moving_avg = (
        F.sum("items").over(window_13m) + F.sum("items").over(window_11m)
    ) / 24
    calendar_month_window = Window.partitionBy("chemical", month("month"))
    return (
        chemical_totals(rows)
        .withColumn("position", month_index())
        .withColumn("trend", when(count("*").over(window_13m) == 13, moving_avg))
        .withColumn(
            "seasonal_index", avg(share("items", "trend")).over(calendar_month_window)
        )
        .withColumn("adjusted_items", share("items", "seasonal_index"))
        .drop("position")
    )


def median_polish(rows: DataFrame, iterations: int = 10) -> DataFrame:
    """Apply Tukey's median polish to each chemical's month-by-year matrix.

    Medians are robust to outliers, so anomalous months show up in ``residual``. Every iteration
    operates within a single chemical, so all iterations run in one stage.
    """
    residual = col("residual")
    cells = chemical_totals(rows).withColumns(
        {
            "month_num": month("month"),
            "year": year("month"),
            "residual": col("items").cast("double"),
        }
    )
    for dimension in ("month_num", "year") * iterations:
        effect = median(residual).over(Window.partitionBy("chemical", dimension))
        cells = cells.withColumn("residual", residual - effect)
    fitted = (col("items") - residual).alias("fitted")
    return cells.select("chemical", "month", "items", fitted, "residual")


def strep_a_winters(rows: DataFrame, baseline: range = BASELINE_WINTERS) -> DataFrame:
    """Sum winter items for each Strep A chemical and all other antibacterials by region and form.

    Each group is compared with its region's antibacterial total for that winter and with its own
    mean over the ``baseline`` winters.
    """
    total_items = sum_or_zero("items").alias("items")
    drug_group = when(
        extract_chemical_code().isin(*STREP_A_CHEMICALS), extract_chemical_code()
    ).otherwise("other")
    liquid_flag = coalesce(is_liquid(), lit(False))
    winter_window = Window.partitionBy("regional_office_code", "winter_year")
    drug_group_window = Window.partitionBy(
        "regional_office_code", "drug_group", "liquid"
    )
    baseline_items = when(col("winter_year").isin(*baseline), col("items")).otherwise(0)
    return (
        rows.where(is_antibacterial() & month("month").isin(*WINTER_MONTHS))
        .groupBy(
            "regional_office_code",
            season_year().alias("winter_year"),
            "bnf_code",
            "bnf_name",
        )
        .agg(total_items)
        .withColumns({"drug_group": drug_group, "liquid": liquid_flag})
        .groupBy("regional_office_code", "winter_year", "drug_group", "liquid")
        .agg(total_items)
        .withColumn("winter_share", share("items", F.sum("items").over(winter_window)))
        .withColumn(
            "baseline_items",
            F.sum(baseline_items).over(drug_group_window) / len(baseline),
        )
        .withColumn("baseline_ratio", share("items", "baseline_items"))
    )
