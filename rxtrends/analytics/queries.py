"""Entry points for running the descriptive analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rxtrends.analytics import (
    approximate,
    areas,
    catalogue,
    doses,
    infections,
    practices,
    seasons,
    spending,
    stewardship,
    trends,
    uptake,
    working_days,
)
from rxtrends.dataset import Dataset
from rxtrends.operators.series import cohort_series
from rxtrends.session import new_scratch_path


def hierarchy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly items, cost and rate for every node of the drug hierarchy."""
    data = Dataset(spark, data_dir)
    return trends.hierarchy_rates(data.rows(), data.population())


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chemical's monthly rate with the same month a year earlier."""
    data = Dataset(spark, data_dir)
    return trends.year_over_year(data.rows(), data.population())


def excess_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each standard cohort's monthly rates since 2020 with its 2014-2019 baseline."""
    data = Dataset(spark, data_dir)
    return trends.excess_over_baseline(data.rows(), data.population())


def working_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the standard series by working days so that years are comparable."""
    data = Dataset(spark, data_dir)
    return working_days.with_working_day_rate(
        cohort_series(data.rows(), data.population())
    )


def rolling_annual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled series per presentation with year-to-date and rolling 12-month totals."""
    data = Dataset(spark, data_dir)
    return trends.rolling_annual_rate(data.rows(), data.population())


def liquid_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquid share of each chemical's monthly items and cost."""
    return trends.liquid_share(Dataset(spark, data_dir).rows())


def surge_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five presentations with the largest year-over-year change per section and month."""
    return trends.surge_contributors(Dataset(spark, data_dir).rows())


def above_baseline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more months in which a chemical exceeds its 2014-2019 monthly maxima."""
    return trends.above_baseline_runs(Dataset(spark, data_dir).rows())


def top_chemicals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most prescribed chemicals per chapter and year, with their prior-year rank."""
    return trends.top_chemicals(Dataset(spark, data_dir).rows())


def chemical_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between established chemicals at lags of up to three months."""
    return trends.lead_lag_correlations(Dataset(spark, data_dir).rows())


def chemical_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five chemicals most correlated with each established one at lags of 1-3 months."""
    return trends.find_top_followers(Dataset(spark, data_dir).rows())


def season_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timing and size of each chemical's peak in each July-to-June season."""
    return seasons.season_peaks(Dataset(spark, data_dir).rows())


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chemical's trend, seasonal index and seasonally adjusted items."""
    return seasons.decompose(Dataset(spark, data_dir).rows())


def seasonal_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each chemical's monthly items into a robust month-and-year fit and a residual."""
    return seasons.median_polish(Dataset(spark, data_dir).rows())


def strep_a_winter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winter prescribing of Strep A and other antibacterials by region and liquid form."""
    return seasons.strep_a_winters(Dataset(spark, data_dir).rows())


def antibacterial_grams_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each antibacterial's annual use by weight, since item counts can be misleading."""
    data = Dataset(spark, data_dir)
    return doses.ingredient_use(data.rows(), data.population())


def annual_spend_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's annual spend per 1,000 people, cost per item and discount."""
    data = Dataset(spark, data_dir)
    return spending.annual_spend(data.rows(), data.population())


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each section's annual list cost change into volume, price, new and dropped products."""
    return spending.price_volume_split(Dataset(spark, data_dir).rows())


def unit_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a presentation's unit price exceeds twice its trailing median."""
    return spending.unit_price_spikes(Dataset(spark, data_dir).rows())


def area_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard cohort series by area, normalised by each area's total prescribing."""
    return areas.area_series(Dataset(spark, data_dir).rows())


def practice_area_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's history of area assignments with effective dates."""
    return areas.area_history(Dataset(spark, data_dir).rows())


def current_boundary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build area series using each practice's latest area, so reassignments don't distort trends."""
    return areas.area_series(
        areas.assign_current_areas(Dataset(spark, data_dir).rows())
    )


def strep_a_items_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's Strep A items per 1,000 residents and items per case versus baseline."""
    data = Dataset(spark, data_dir)
    cases = data.table("strep_a_cases")
    residents = data.table("area_population")
    return infections.items_per_case(data.rows(), cases, residents)


def practice_seasonal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each practice's antibacterial items into a month-by-year matrix."""
    return practices.antibacterial_matrices(Dataset(spark, data_dir).rows())


def practice_share_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly deciles across practices of each section's share of items."""
    return practices.share_percentiles(Dataset(spark, data_dir).rows())


def practice_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practice's annual antibacterial share and flag outliers."""
    return stewardship.flag_outliers(Dataset(spark, data_dir).rows())


def practice_quintile_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count practice transitions between antibacterial share quintiles to measure persistence."""
    return stewardship.count_quintile_transitions(Dataset(spark, data_dir).rows())


def practice_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a practice's antibacterial share has risen relative to the national trend."""
    return stewardship.detect_sustained_increases(Dataset(spark, data_dir).rows())


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual growth by section, controlling for practice openings, closures and gaps."""
    return practices.like_for_like_growth(Dataset(spark, data_dir).rows())


def surge_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count practices that exceed their own antibacterial baseline in each month since 2020."""
    return practices.surge_breadth(Dataset(spark, data_dir).rows())


def similar_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each practice's five nearest peers by prescribing profile."""
    return practices.similar_practices(Dataset(spark, data_dir).rows())


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug code's description history, flagging changes in liquid classification."""
    return catalogue.description_history(Dataset(spark, data_dir).rows())


def presentation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drug codes into products across code and description changes."""
    return catalogue.presentation_lineage(Dataset(spark, data_dir).rows())


def new_chemical_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of active practices that have adopted each new chemical."""
    return uptake.drug_uptake(Dataset(spark, data_dir).rows(), "chemical")


def new_presentation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of active practices that have adopted each new drug code."""
    return uptake.drug_uptake(Dataset(spark, data_dir).rows(), "presentation")


def approx_rolling_practice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 12-month count of distinct practices prescribing each chemical."""
    rows = Dataset(spark, data_dir).rows()
    sketches = approximate.store_reach_sketches(rows, new_scratch_path(spark, "reach"))
    return approximate.estimate_rolling_reach(sketches.read())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost-per-item quantiles for each chemical and year."""
    return approximate.estimate_cost_quantiles(Dataset(spark, data_dir).rows())


def frequent_presentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find presentations that account for at least 1% of an area's annual items."""
    return approximate.frequent_presentations(Dataset(spark, data_dir).rows())


def sampled_series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each section's monthly items and their uncertainty from a stored 10% sample."""
    rows = Dataset(spark, data_dir).rows()
    sample = approximate.store_sample(rows, new_scratch_path(spark, "sample"))
    return approximate.estimate_series_from_sample(sample.read())
