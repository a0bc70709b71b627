"""Alerts for areas whose monthly antibacterial items exceed 1.5 times the baseline."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, when, year
from pyspark.sql.streaming import StreamingQuery

from rxtrends.functions.bnf import is_antibacterial
from rxtrends.functions.months import BASELINE_YEARS, in_months, in_years
from rxtrends.operators.rollup import exclude_practices
from rxtrends.operators.totals import get_distinct_months
from rxtrends.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ, build_schema
from rxtrends.session import broadcast_if_small, checkpointed
from rxtrends.sources.table import PartitionValue, Table
from rxtrends.streaming.runner import start

SURGE_FACTOR = Fraction(3, 2)

ARRIVALS_SCHEMA = build_schema(
    pco_code=TEXT, month=DATE, received_at=TIMESTAMP_NTZ, items=LONG
)
BASELINES_SCHEMA = build_schema(pco_code=TEXT, month_num=INT, items=LONG)
ALERTS_SCHEMA = build_schema(
    pco_code=TEXT,
    month=DATE,
    alert_at=TIMESTAMP_NTZ,
    items_at_alert=LONG,
    baseline_items=DOUBLE,
)


def select_antibacterial_arrivals(raw_df: DataFrame) -> DataFrame:
    """Select ``(pco_code, month, received_at, items)`` from antibacterial rows with positive items.

    ``received_at`` is set to null for baseline months, since only their totals are needed.
    """
    received_at = when(~in_years(BASELINE_YEARS), col("received_at")).alias(
        "received_at"
    )
    return (
        exclude_practices(raw_df)
        .where(col("pco_code").isNotNull() & is_antibacterial() & (col("items") > 0))
        .where(year("month") >= BASELINE_YEARS[0])
        .select("pco_code", "month", received_at, "items")
    )


def _received_epoch_minute() -> Column:
    """Return ``received_at`` in epoch minutes. ``date_trunc`` would use the session time zone."""
    return floor(expr("received_at - TIMESTAMP_NTZ '1970-01-01'").cast("long") / 60)


def _find_threshold_crossing(df: DataFrame, order_col: str) -> DataFrame:
    """Return the first row per area and month whose running total exceeds the threshold.

    The total starts from the ``before`` column, which is updated to the total preceding that row.
    Item counts are integers, so flooring the threshold does not affect the result.
    """
    factor = SURGE_FACTOR / len(BASELINE_YEARS)
    threshold = expr(f"(baseline_total * {factor.numerator}) div {factor.denominator}")
    prior_total = col("before")
    items = col("items")
    running_total = F.sum(items).over(
        Window.partitionBy("pco_code", "month").orderBy(order_col)
    )
    cumulative_df = df.withColumn("before", prior_total + running_total - items)
    return cumulative_df.where(
        (prior_total <= threshold) & (prior_total + items > threshold)
    )


def compute_baseline_totals(arrivals_df: DataFrame) -> DataFrame:
    """Sum items by area and calendar month over the baseline years."""
    baseline_df = arrivals_df.where(in_years(BASELINE_YEARS)).withColumn(
        "month_num", F.month("month")
    )
    return baseline_df.groupBy("pco_code", "month_num").agg(
        F.sum("items").alias("items")
    )


def find_surges(arrivals_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Return one alert per area and post-baseline month whose items exceed the threshold.

    The running total is computed by minute first, then by timestamp within the minute that crosses
    the threshold. This avoids sorting all of a skewed area's rows in a single task.
    """
    total_items = F.sum("items").alias("items")
    baselines_df = baselines_df.withColumnRenamed("items", "baseline_total")
    monitored_df = arrivals_df.where(~in_years(BASELINE_YEARS)).withColumn(
        "minute", _received_epoch_minute()
    )
    minute_totals_df = (
        monitored_df.groupBy("pco_code", "month", "minute")
        .agg(total_items)
        .withColumns({"month_num": F.month("month"), "before": lit(0)})
        .join(broadcast_if_small(baselines_df), ["pco_code", "month_num"])
    )
    crossing_minutes_df = broadcast_if_small(
        _find_threshold_crossing(minute_totals_df, "minute").drop("items")
    )
    timestamp_totals_df = (
        monitored_df.join(crossing_minutes_df, ["pco_code", "month", "minute"])
        .groupBy(*crossing_minutes_df.columns, "received_at")
        .agg(total_items)
    )
    return _find_threshold_crossing(timestamp_totals_df, "received_at").select(
        "pco_code",
        "month",
        col("received_at").alias("alert_at"),
        (col("before") + col("items")).alias("items_at_alert"),
        (col("baseline_total") / len(BASELINE_YEARS)).alias("baseline_items"),
    )


def _merge_batch_idempotently(
    table: Table,
    batch_df: DataFrame,
    partitions: Iterable[PartitionValue],
    batch_id: int,
) -> None:
    """Add a batch's items to ``partitions`` once, using the last merged batch ID as the revision."""
    last_batch_ids = table.revisions()
    pending = [
        partition
        for partition in partitions
        if last_batch_ids.get(partition, -1) < batch_id
    ]
    if pending:
        combined_df = table.read(pending).unionByName(
            batch_df.where(col(table.partition_by).isin(pending))
        )
        totals_df = combined_df.groupBy(combined_df.drop("items").columns).agg(
            F.sum("items").alias("items")
        )
        table.replace(totals_df, dict.fromkeys(pending, batch_id))


class SurgeAlerts:
    """Maintains an alert table in ``folder`` with at most one row per area and month.

    Late data can change an alert's timestamp, and late baseline data can retract the alert, so the
    baselines and aggregated arrivals are also stored, partitioned by month. Each micro-batch reads
    only the affected months and recomputes their alerts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._alerts = Table(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, layout="balanced"
        )
        self._arrivals = Table(
            spark, f"{folder}/arrivals", ARRIVALS_SCHEMA, "month", layout="balanced"
        )
        self._baselines = Table(
            spark, f"{folder}/baselines", BASELINES_SCHEMA, "month_num"
        )

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw rows, which may arrive out of order."""
        return start(
            select_antibacterial_arrivals(raw_df), self._absorb, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return ``(pco_code, month, alert_at, items_at_alert, baseline_items)`` as of the last batch."""
        return self._alerts.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy("pco_code", "month", "received_at")
        totals_df = checkpointed(grouped.agg(F.sum("items").alias("items")))
        months = get_distinct_months(totals_df)
        monitored_months = {
            month for month in months if month.year not in BASELINE_YEARS
        }
        baseline_month_nums = {
            month.month for month in months if month.year in BASELINE_YEARS
        }
        _merge_batch_idempotently(
            self._baselines,
            compute_baseline_totals(totals_df),
            baseline_month_nums,
            batch_id,
        )
        _merge_batch_idempotently(self._arrivals, totals_df, monitored_months, batch_id)

        affected_months = monitored_months | {
            month
            for month in self._arrivals.revisions()
            if month.month in baseline_month_nums
        }
        if affected_months:
            baselines_df = self._baselines.read(
                {month.month for month in affected_months}
            )
            recomputed_df = find_surges(
                self._arrivals.read(affected_months), baselines_df
            )
            unaffected_df = self._alerts.read().where(~in_months(affected_months))
            self._alerts.replace_all(unaffected_df.unionByName(recomputed_df))
