"""Entry points that run the streaming jobs on a directory of input tables.

Each job stores its tables and checkpoint in ``folder``, so a later call resumes from there. If
``folder`` is omitted, the job starts in a new directory in the cluster's shared scratch space. It
returns after processing all available data, unless a trigger ``interval`` such as ``"10 minutes"``
keeps it running.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtrends.dataset import Dataset, with_first_issue
from rxtrends.session import new_scratch_path
from rxtrends.streaming.cohort_series import LiveSeries
from rxtrends.streaming.running_totals import ArrivalMonitor, LatestIssueTotals
from rxtrends.streaming.surge_alerts import SurgeAlerts


def stream_cohort_series(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally compute the standard cohorts' series, including late data."""
    dataset = Dataset(spark, data_dir)
    series = LiveSeries(
        folder or new_scratch_path(spark, "live-series"), dataset.population()
    )
    series.follow(dataset.stream("epd_raw"), interval).awaitTermination()
    return series.read()


def stream_latest_issue(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute section totals for each month's latest issue. Issues may arrive out of order."""
    dataset = Dataset(spark, data_dir)
    totals = LatestIssueTotals(spark, folder or new_scratch_path(spark, "latest-issue"))
    issues_df = with_first_issue(
        dataset.stream("epd_raw"), dataset.stream("epd_reissues")
    )
    totals.follow(issues_df, interval).awaitTermination()
    return totals.read()


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect when each area's monthly antibacterial items exceed 1.5 times the baseline."""
    alerts = SurgeAlerts(spark, folder or new_scratch_path(spark, "surge-alerts"))
    alerts.follow(
        Dataset(spark, data_dir).stream("epd_raw"), interval
    ).awaitTermination()
    return alerts.read()


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count each month's rows by arrival day and flag late arrivals."""
    monitor = ArrivalMonitor(spark, folder or new_scratch_path(spark, "arrivals"))
    monitor.follow(
        Dataset(spark, data_dir).stream("epd_raw"), interval
    ).awaitTermination()
    return monitor.read()
