"""One-month-ahead forecasts of each practice's antibacterial items.

Provides two models: per-practice seasonal smoothing and a regression pooled across all practices.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    month,
    percentile,
    row_number,
    sqrt,
    zeroifnull,
)

from rxtrends.algorithms.smoothing import seasonal_smoothing
from rxtrends.functions.months import month_at, month_index
from rxtrends.functions.numbers import share
from rxtrends.operators.totals import monthly_antibacterial_totals
from rxtrends.session import broadcast_if_small, checkpointed

# Trailing window lengths, in monthly reports, for a practice's size relative to the average.
SIZE_WINDOW_MONTHS = (3, 12, 36)

# A calendar month's baseline is its median over this many previous years.
BASELINE_YEARS = 6

# A small ridge penalty stabilizes the fit, since the features are nearly collinear.
REGULARISATION = 1e-3

_OUTLOOKS = ("usual", "current")
_FEATURES = [
    f"{outlook}_{span}" for span in SIZE_WINDOW_MONTHS for outlook in _OUTLOOKS
]


def smooth_practice_series(
    df: DataFrame, level_gain: float = 0.2, season_gain: float = 0.1
) -> DataFrame:
    """Return ``(practice_code, month, items, forecast, level)`` after each practice's first year.

    The first twelve months initialize the level and seasonal components. Each later month is
    forecast from them, and the forecast error updates both. A month without a report has null items.
    """
    points = monthly_antibacterial_totals(df).select(
        "practice_code", month_index(), "items"
    )
    smoothed_df = seasonal_smoothing(
        points.toDF("id", "step", "value"), 12, level_gain, season_gain
    )
    dated_df = smoothed_df.withColumn("step", month_at("step"))
    return dated_df.withColumnsRenamed(
        {"id": "practice_code", "step": "month", "value": "items"}
    )


def _compute_national_levels(monthly_totals: DataFrame) -> DataFrame:
    """Compute monthly ``average`` practice demand and its baseline (``usual``) from prior years."""
    month_window = Window.partitionBy(month("month")).orderBy("month")
    baseline = percentile("average", 0.5).over(
        month_window.rowsBetween(-BASELINE_YEARS, -1)
    )
    return (
        monthly_totals.groupBy("month")
        .agg(avg("demand").alias("average"))
        .withColumn("usual", baseline)
    )


def _with_features(monthly_totals: DataFrame) -> DataFrame:
    """Add features that use only earlier months, and drop each practice's first report.

    Each feature is the square root of the practice's recent relative size times a national forecast:
    the seasonal baseline, or that baseline scaled by the previous report's average-to-baseline ratio.
    """
    practice_window = Window.partitionBy("practice_code").orderBy("month")
    baseline = coalesce("usual", lag("average").over(practice_window))
    drift = coalesce(lag(share("average", "usual")).over(practice_window), lit(1.0))
    national_forecasts = dict(zip(_OUTLOOKS, (baseline, baseline * drift), strict=True))
    features = {}
    for span in SIZE_WINDOW_MONTHS:
        trailing_window = practice_window.rowsBetween(-span, -1)
        relative_size = share(
            F.sum("demand").over(trailing_window),
            F.sum("average").over(trailing_window),
        )
        for name, forecast in national_forecasts.items():
            features[f"{name}_{span}"] = sqrt(zeroifnull(relative_size * forecast))
    return (
        monthly_totals.join(
            broadcast_if_small(_compute_national_levels(monthly_totals)), "month"
        )
        .withColumns({**features, "report_no": row_number().over(practice_window)})
        .where(col("report_no") > 1)
        .select(*monthly_totals.columns, *_FEATURES)
    )


def _fit_sqrt_demand(training_df: DataFrame) -> Column:
    """Return the fitted expression for sqrt(demand), or the feature mean if there is no data."""
    intercept, weights = 0.0, [1 / len(_FEATURES)] * len(_FEATURES)
    if not training_df.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(training_df)
        model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(
            assembled_df.select("features", sqrt("demand").alias("label"))
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    terms = (
        col(name) * weight for name, weight in zip(_FEATURES, weights, strict=True)
    )
    return sum(terms, lit(intercept))


def backtest_demand(df: DataFrame, test_months: int = 12) -> DataFrame:
    """Predict each report in the last ``test_months`` with one model trained on earlier months.

    All practices share the national seasonal pattern. The square-root transform stabilizes variance
    across practice sizes and keeps predictions near the median, which minimizes absolute
    error.
    """
    monthly_totals = checkpointed(
        monthly_antibacterial_totals(df).withColumn("demand", greatest("items", lit(0)))
    )
    latest_month_index = monthly_totals.agg(F.max(month_index())).first()[0] or 0
    is_test = month_index() > latest_month_index - test_months
    features_df = checkpointed(_with_features(monthly_totals))
    sqrt_prediction = greatest(_fit_sqrt_demand(features_df.where(~is_test)), lit(0.0))
    return features_df.where(is_test).select(
        "practice_code",
        "month",
        "items",
        F.pow(sqrt_prediction, 2).alias("predicted_items"),
    )
