"""Detect practices with unusually high antibacterial prescribing and measure its persistence.

The metric is the antibacterial share of a practice's items, so patient list sizes are not needed.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    first,
    lag,
    least,
    lit,
    signum,
    size,
    struct,
    when,
    year,
)

from rxtrends.algorithms.percentiles import exact_percentiles
from rxtrends.functions.bnf import is_antibacterial
from rxtrends.functions.numbers import safe_divide, share, sum_or_zero
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.session import broadcast_if_small, checkpointed

QUINTILE_PERCENTILES = (20, 40, 60, 80)

# By Lundberg's inequality, a CUSUM of uniformly distributed ranks minus the slack exceeds h with
# probability at most exp(-decay * h), provided exp(decay) - 1 <= decay * exp(decay * slack).
_SLACK, _TAIL_DECAY = 0.7, 5.92


def _compute_antibacterial_totals(rows: DataFrame, period: Column | str) -> DataFrame:
    antibacterial_items = sum_or_zero("items", where=is_antibacterial()).alias(
        "antibacterial_items"
    )
    grouped = filter_coded_rows(rows).groupBy(period, "practice_code")
    return grouped.agg(sum_or_zero("items").alias("items"), antibacterial_items)


def _compute_yearly_shares(rows: DataFrame, min_items: int) -> DataFrame:
    return checkpointed(
        _compute_antibacterial_totals(rows, year("month").alias("year"))
        .where(col("items") >= min_items)
        .withColumn("share", safe_divide("antibacterial_items", "items"))
    )


def _with_yearly_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    medians = exact_percentiles(df, ["year"], value, [50]).select("year", "value")
    return df.join(
        broadcast_if_small(medians.withColumnRenamed("value", output_col)), "year"
    )


def flag_outliers(
    rows: DataFrame, min_items: int = 100, max_deviations: float = 4.5
) -> DataFrame:
    """Flag practices whose annual antibacterial share is an outlier.

    Outliers lie more than ``max_deviations`` median absolute deviations (MAD) from the median.
    Both medians are exact and computed per year over practices with at least ``min_items`` items.
    """
    deviation = col("share") - col("median_share")
    threshold = max_deviations * col("median_deviation")
    flag = (
        when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("usual")
    )
    shares = _with_yearly_median(
        _compute_yearly_shares(rows, min_items), col("share"), "median_share"
    )
    return _with_yearly_median(shares, F.abs(deviation), "median_deviation").withColumn(
        "flag", flag
    )


def count_quintile_transitions(rows: DataFrame, min_items: int = 100) -> DataFrame:
    """Count year-over-year practice transitions between antibacterial share quintiles.

    Quintiles (1 is lowest) are computed per year over practices with at least ``min_items`` items;
    ties share a quintile. ``move_share`` is the fraction of practices from the same prior quintile.
    Diagonal values near 0.2 mean high ranks reflect random variation, not persistent behaviour.
    """
    shares = _compute_yearly_shares(rows, min_items)
    percentiles = exact_percentiles(
        shares, ["year"], col("share"), QUINTILE_PERCENTILES
    )
    cutoffs = percentiles.groupBy("year").agg(collect_list("value").alias("cuts"))
    prior_year_window = (
        Window.partitionBy("practice_code").orderBy("year").rangeBetween(-1, -1)
    )
    prior_quintile_window = Window.partitionBy("year", "prior_quintile")
    return (
        shares.join(broadcast_if_small(cutoffs), "year")
        .withColumn(
            "quintile", 1 + size(F.filter("cuts", lambda cutoff: col("share") > cutoff))
        )
        .withColumn("prior_quintile", first("quintile").over(prior_year_window))
        .where(col("prior_quintile").isNotNull())
        .groupBy("year", "prior_quintile", "quintile")
        .agg(count("*").alias("practices"))
        .withColumn(
            "move_share",
            safe_divide("practices", F.sum("practices").over(prior_quintile_window)),
        )
    )


def _compute_sequential_ranks(rows: DataFrame, baseline_reports: int) -> DataFrame:
    """Rank each post-baseline report against the practice's earlier ones (``standing``, 0 to 1).

    Reports are ranked by the ratio of their antibacterial share to that month's national share,
    using midranks for ties. While a practice's behaviour is unchanged, its ranks are independent
    and uniformly distributed, however noisy its data is.
    """
    reports = checkpointed(
        _compute_antibacterial_totals(rows, "month").where(col("items") > 0)
    )
    observed, relative_share, history = map(
        col, ("antibacterial_items", "level", "earlier")
    )
    national_shares = reports.groupBy("month").agg(
        share(F.sum(observed), F.sum("items")).alias("share")
    )
    practice_window = Window.partitionBy("practice_code").orderBy("month")
    history_window = practice_window.rowsBetween(Window.unboundedPreceding, -1)
    sign_sum = aggregate(
        history, lit(0.0), lambda acc, x: acc + signum(relative_share - x)
    )
    return (
        reports.join(broadcast_if_small(national_shares.where("share > 0")), "month")
        .withColumn("level", observed / col("items") / col("share"))
        .withColumn("earlier", collect_list(relative_share).over(history_window))
        .where(size(history) >= baseline_reports)
        .withColumn("standing", 0.5 + sign_sum / (2 * size(history) + 2))
    )


def _compute_cusum_threshold(false_alarm_rate: float) -> float:
    """Return the CUSUM threshold that limits false alarms to ``false_alarm_rate`` per report."""
    return -log(false_alarm_rate) / _TAIL_DECAY


def detect_sustained_increases(
    rows: DataFrame, baseline_reports: int = 24, false_alarm_rate: float = 1e-4
) -> DataFrame:
    """Return each practice's first alert for a sustained rise in share against the national trend.

    Uses a sequential rank CUSUM (McDonald, 1990). Each report adds its rank minus 0.7, the sum is
    floored at 0, and exceeding the threshold triggers an alert. A month adds at most 0.3, so by
    default an alert needs six or more high months and a single spike cannot trigger one. The
    threshold keeps false alarms below ``false_alarm_rate`` per report: by default, 1% of practices
    over eight years. ``rising_since`` is the month in which the sum last rose from 0.
    """
    running_window = Window.partitionBy("practice_code").orderBy("month")
    running_sum = col("climb")
    cusum = col("cusum")
    alert = struct(col("month").alias("alert_month"), "rising_since", "cusum")
    return (
        _compute_sequential_ranks(rows, baseline_reports)
        .withColumn("climb", F.sum(col("standing") - _SLACK).over(running_window))
        # Flooring a running sum at 0 is equivalent to subtracting its running minimum.
        .withColumn(
            "cusum",
            running_sum - least(F.min(running_sum).over(running_window), lit(0.0)),
        )
        .withColumn(
            "restart", when(lag(cusum, 1, 0.0).over(running_window) == 0, col("month"))
        )
        .withColumn("rising_since", F.max("restart").over(running_window))
        .where(cusum > _compute_cusum_threshold(false_alarm_rate))
        .groupBy("practice_code")
        .agg(F.min(alert).alias("alert"))
        .select("practice_code", "alert.*")
    )
