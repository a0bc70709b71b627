"""Analyse prescribing trends year over year and against the pre-pandemic baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from rxtrends import schemas
from rxtrends.algorithms.correlation import (
    Alignments,
    lagged_correlations,
    top_lagged_correlations,
)
from rxtrends.functions.bnf import (
    LEVEL_WIDTHS,
    explode_ancestors,
    extract_chemical_code,
    code_at_level,
    is_liquid,
)
from rxtrends.functions.months import BASELINE_YEARS, in_years, month_index, shift_month
from rxtrends.functions.numbers import per_1000, safe_divide, share, sum_or_zero
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.population import join_population
from rxtrends.operators.series import to_rate_series, items_by_cohort
from rxtrends.operators.totals import (
    explode_with_prior_period,
    chemical_totals,
    code_totals,
    filter_coded_rows,
    get_distinct_months,
    collect_dense_series,
)
from rxtrends.session import checkpointed


def hierarchy_rates(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Compute monthly items, cost and rate for every node of the drug hierarchy.

    All levels are rolled up from chemical totals to avoid duplicating raw rows for each level.
    """
    aggregations = [
        sum_or_zero("items").alias("items"),
        sum_or_zero("actual_cost").cast(schemas.AMOUNT_TOTAL).alias("actual_cost"),
    ]
    node_totals = (
        filter_coded_rows(rows)
        .groupBy(code_at_level("chemical").alias("chemical"), "month")
        .agg(*aggregations)
        .withColumn("chemical", extract_chemical_code("chemical"))
        .select("*", explode_ancestors("chemical", list(LEVEL_WIDTHS)))
        .groupBy("level", "code", "month")
        .agg(*aggregations)
    )
    rate = per_1000("items").alias("items_per_1000")
    return join_population(node_totals, population).select(*node_totals.columns, rate)


def year_over_year(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each chemical's monthly rate with its rate exactly 12 months earlier."""
    prior_year_window = (
        Window.partitionBy("chemical").orderBy(month_index()).rangeBetween(-12, -12)
    )
    return (
        join_population(chemical_totals(rows), population)
        .select("chemical", "month", "items", per_1000("items").alias("items_per_1000"))
        .withColumn("prior_per_1000", first("items_per_1000").over(prior_year_window))
        .withColumn("rate_ratio", safe_divide("items_per_1000", "prior_per_1000"))
    )


def excess_over_baseline(
    rows: DataFrame,
    population: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    baseline: range = BASELINE_YEARS,
) -> DataFrame:
    """Compare each cohort's post-baseline rates with its baseline mean for that calendar month."""
    totals = items_by_cohort(rows, cohorts).fillna(0, ["items"])
    calendar_month_window = Window.partitionBy("cohort", F.month("date"))
    baseline_rate = avg(when(in_years(baseline, "date"), col("items_per_1000"))).over(
        calendar_month_window
    )
    return (
        to_rate_series(join_population(totals, population), "cohort")
        .select(
            "cohort", "date", "items_per_1000", baseline_rate.alias("baseline_per_1000")
        )
        .where(year("date") > baseline[-1])
        .withColumn("rate_ratio", safe_divide("items_per_1000", "baseline_per_1000"))
    )


def rolling_annual_rate(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per drug code with year-to-date and rolling 12-month totals.

    Each observed month is exploded to fill the gap before the next one, avoiding a calendar join.
    """
    code_window = Window.partitionBy("bnf_code").orderBy("month")
    months_to_next = coalesce(
        lead(month_index()).over(code_window) - month_index(), lit(1)
    )
    ytd_window = Window.partitionBy("bnf_code", year("month")).orderBy("month")
    rolling_items = when(
        row_number().over(code_window) >= 12,
        F.sum("items").over(code_window.rowsBetween(-11, 0)),
    )
    series = (
        code_totals(rows)
        .withColumn("span", months_to_next)
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "bnf_code",
            add_months("month", "step").alias("month"),
            when(col("step") == 0, col("items")).otherwise(0).alias("items"),
        )
        .withColumn("year_to_date_items", F.sum("items").over(ytd_window))
        .withColumn("rolling_items", rolling_items)
    )
    rate = per_1000("rolling_items").alias("rolling_per_1000")
    return join_population(series, population, "left").select(*series.columns, rate)


def liquid_share(rows: DataFrame) -> DataFrame:
    """Compute each chemical's monthly liquid share of items and cost, a proxy for paediatric use."""
    liquid_flag = col("liquid")
    items = sum_or_zero("items")
    liquid_items = sum_or_zero("items", where=liquid_flag)
    cost = sum_or_zero("actual_cost")
    liquid_cost = sum_or_zero("actual_cost", where=liquid_flag)
    return (
        filter_coded_rows(rows)
        .groupBy(code_at_level("chemical").alias("chemical"), "month", "bnf_name")
        .agg(items.alias("items"), cost.alias("actual_cost"))
        .withColumns(
            {"chemical": extract_chemical_code("chemical"), "liquid": is_liquid()}
        )
        .groupBy("chemical", "month")
        .agg(
            items.alias("items"),
            liquid_items.alias("liquid_items"),
            share(liquid_items, items).alias("liquid_item_share"),
            share(liquid_cost, cost).alias("liquid_cost_share"),
        )
    )


def surge_contributors(rows: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` drug codes per section and month by absolute year-over-year item change.

    A month is compared only if both it and the prior-year month have data. The windows run on
    aggregated totals, so each month has one row per drug code regardless of the raw row count.
    """
    is_prior = col("is_prior")
    change = col("item_change")
    month_window = Window.partitionBy("month")
    section_window = Window.partitionBy("month", "bnf_section_code")
    return (
        explode_with_prior_period(code_totals(rows), "month", add_months("month", 12))
        .repartition("month")
        .groupBy("month", "bnf_code")
        .agg(
            sum_or_zero("items", where=~is_prior).alias("items"),
            sum_or_zero("items", where=is_prior).alias("prior_items"),
            bool_or(~is_prior).alias("seen_now"),
            bool_or(is_prior).alias("seen_before"),
        )
        .withColumn(
            "comparable",
            F.max("seen_now").over(month_window)
            & F.max("seen_before").over(month_window),
        )
        .withColumn("item_change", col("items") - col("prior_items"))
        .where(col("comparable") & (change != 0))
        .withColumn("bnf_section_code", code_at_level("section"))
        .select(
            "month",
            "bnf_section_code",
            row_number()
            .over(section_window.orderBy(F.abs(change).desc(), "bnf_code"))
            .alias("rank"),
            "bnf_code",
            "items",
            "prior_items",
            "item_change",
            F.sum(change).over(section_window).alias("section_change"),
        )
        .where(col("rank") <= top)
    )


def above_baseline_runs(
    rows: DataFrame, baseline: range = BASELINE_YEARS, min_months: int = 3
) -> DataFrame:
    """Find runs of months in which a chemical exceeds its baseline maximum for the calendar month."""
    calendar_month_window = Window.partitionBy("chemical", F.month("month"))
    baseline_max = F.max(when(in_years(baseline), col("items"))).over(
        calendar_month_window
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = month_index() - row_number().over(
        Window.partitionBy("chemical").orderBy("month")
    )
    return (
        chemical_totals(rows)
        .withColumn("ceiling", baseline_max)
        .where((year("month") > baseline[-1]) & (col("items") > col("ceiling")))
        .withColumn("run", run_id)
        .groupBy("chemical", "run")
        .agg(
            F.min("month").alias("run_start"),
            F.max("month").alias("run_end"),
            count("*").cast("int").alias("run_months"),
            F.sum("items").alias("items"),
            F.sum(col("items") - col("ceiling")).alias("excess_items"),
        )
        .where(col("run_months") >= min_months)
        .drop("run")
    )


def top_chemicals(rows: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` chemicals by items per chapter and year, with their prior-year rank."""
    chapter_window = Window.partitionBy("bnf_chapter_code", "year")
    chemical_window = Window.partitionBy("bnf_chapter_code", "chemical")
    prior_year_window = chemical_window.orderBy("year").rangeBetween(-1, -1)
    return (
        chemical_totals(rows.withColumn("year", year("month")), by=["year"])
        .withColumn("bnf_chapter_code", code_at_level("chapter", "chemical"))
        .select(
            "year",
            "bnf_chapter_code",
            row_number()
            .over(chapter_window.orderBy(desc("items"), "chemical"))
            .alias("rank"),
            "chemical",
            "items",
            share("items", F.sum("items").over(chapter_window)).alias("chapter_share"),
        )
        .withColumn("prior_rank", first("rank").over(prior_year_window))
        .where(col("rank") <= top)
    )


def _build_aligned_series(
    rows: DataFrame, lags: range, min_months: int
) -> tuple[DataFrame, Alignments]:
    """Build zero-filled series over all months with data, plus the index alignments for each lag.

    Only established chemicals, those observed in at least ``min_months`` months, are included.
    """
    totals = checkpointed(chemical_totals(rows))
    months = get_distinct_months(totals)
    positions = {month: position for position, month in enumerate(months)}
    alignments = {
        lag: [
            (positions[m], positions[shift_month(m, lag)])
            for m in positions
            if shift_month(m, lag) in positions
        ]
        for lag in lags
    }
    eligible_series = (
        collect_dense_series(totals, "chemical", months)
        .where(col("months_seen") >= min_months)
        .select(col("chemical").alias("id"), "series")
    )
    return eligible_series, alignments


def lead_lag_correlations(
    rows: DataFrame, max_lag: int = 3, min_months: int = 60
) -> DataFrame:
    """Correlate every pair of established chemicals at lags of 0 to ``max_lag`` months.

    Output size is quadratic in the number of chemicals; :func:`find_top_followers` avoids this.
    """
    correlations = lagged_correlations(
        *_build_aligned_series(rows, range(max_lag + 1), min_months)
    )
    return correlations.withColumnsRenamed(
        {"lag": "lag_months", "pairs": "month_pairs"}
    )


def find_top_followers(
    rows: DataFrame, top: int = 5, max_lag: int = 3, min_months: int = 60
) -> DataFrame:
    """Find the ``top`` chemicals correlated with each established one, 1 to ``max_lag`` months later."""
    top_correlations = top_lagged_correlations(
        *_build_aligned_series(rows, range(1, max_lag + 1), min_months), top
    )
    return top_correlations.withColumnsRenamed(
        {"lag": "lag_months", "pairs": "month_pairs"}
    )
