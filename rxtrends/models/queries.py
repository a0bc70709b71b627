"""Entry points for running the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rxtrends.dataset import Dataset
from rxtrends.models import chemical_fits, clusters, liquid_classifier
from rxtrends.models.cost_imputation import impute_actual_cost
from rxtrends.models.guidance_effect import estimate_guidance_effect
from rxtrends.models.hierarchy_forecast import reconciled_forecast
from rxtrends.models.nowcast import nowcast
from rxtrends.models.practice_forecasts import backtest_demand, smooth_practice_series


def counterfactual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chemical's rate since 2020 to a forecast from 2014-2019 trend and seasonality."""
    data = Dataset(spark, data_dir)
    return chemical_fits.forecast_counterfactual_rates(data.rows(), data.population())


def seasonal_cycle_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chemical's seasonal amplitude and phase before 2020 and after 2021."""
    return chemical_fits.compute_cycle_shift(Dataset(spark, data_dir).rows())


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each chemical's series at persistent level shifts."""
    return chemical_fits.segment_by_level_shifts(Dataset(spark, data_dir).rows())


def reconciled_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last twelve months from earlier data at every level of the hierarchy."""
    return reconciled_forecast(Dataset(spark, data_dir).rows())


def late_arrival_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the standard cohorts' latest monthly totals to account for late-arriving rows."""
    return nowcast(Dataset(spark, data_dir).rows())


def smoothed_practice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's smoothed antibacterial level and the resulting monthly forecasts."""
    return smooth_practice_series(Dataset(spark, data_dir).rows())


def practice_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a global model of antibacterial items per practice on the last year of data."""
    return backtest_demand(Dataset(spark, data_dir).rows())


def practice_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group practices into six clusters by drug chapter mix, separating out specialist services."""
    return clusters.cluster_practices(Dataset(spark, data_dir).rows())


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chemicals into five clusters by seasonal profile."""
    return clusters.cluster_seasonal_shapes(Dataset(spark, data_dir).rows())


def liquid_form_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the manual labels and predict each known description's oral liquid probability."""
    data = Dataset(spark, data_dir)
    labels = data.table("form_labels")
    descriptions = (
        data.raw().select("bnf_description").union(labels.select("bnf_description"))
    )
    return liquid_classifier.classify(liquid_classifier.train(labels), descriptions)


def learned_liquid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly liquid items per cohort under the rule-based filter and the classifier."""
    data = Dataset(spark, data_dir)
    model = liquid_classifier.train(data.table("form_labels"))
    return liquid_classifier.compare_liquid_series(model, data.rows())


def actual_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's discount and item fee, and impute its missing actual costs."""
    return impute_actual_cost(Dataset(spark, data_dir).rows())


def guidance_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate excess prescribing caused by the Strep A guidance per area, with 95% intervals."""
    data = Dataset(spark, data_dir)
    return estimate_guidance_effect(data.rows(), data.population())
