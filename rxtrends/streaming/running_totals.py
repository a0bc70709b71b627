"""Streaming aggregations that maintain tables of running totals over raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, to_date, when
from pyspark.sql.streaming import StreamingQuery

from rxtrends.functions.bnf import code_at_level
from rxtrends.functions.months import ON_TIME_DAYS
from rxtrends.functions.numbers import safe_divide, sum_or_zero
from rxtrends.operators.merge import upsert
from rxtrends.operators.rollup import is_included_practice
from rxtrends.schemas import AMOUNT_TOTAL, DATE, INT, LONG, TEXT, build_schema
from rxtrends.sources.table import Table
from rxtrends.streaming.runner import start_aggregation_query

SECTION_TOTALS_SCHEMA = build_schema(
    month=DATE,
    bnf_section_code=TEXT,
    issue_no=INT,
    items=LONG,
    actual_cost=AMOUNT_TOTAL,
)
DAILY_ARRIVALS_SCHEMA = build_schema(
    month=DATE, received_day=DATE, row_count=LONG, items=LONG
)


class LatestIssueTotals:
    """Maintains section totals in ``folder`` for each month's highest issue number."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = Table(spark, folder, SECTION_TOTALS_SCHEMA)

    def follow(
        self, issues_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw rows with an ``issue_no``, arriving in any order.

        Excluded rows are aggregated under a null section, because an issue containing only
        excluded rows must still supersede the previous issue.
        """
        section = when(is_included_practice(), code_at_level("section")).alias(
            "bnf_section_code"
        )
        totals_df = issues_df.groupBy("month", section, "issue_no").agg(
            sum_or_zero("items").alias("items"),
            sum_or_zero("actual_cost").alias("actual_cost"),
        )
        return start_aggregation_query(
            totals_df, self._store, self._table.root, interval
        )

    def read(self) -> DataFrame:
        """Return ``(month, bnf_section_code, issue_no, items, actual_cost)`` as of the last batch."""
        return self._table.read().where(col("bnf_section_code").isNotNull())

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        merged_df = upsert(
            self._table.read(), updates_df, ["month", "bnf_section_code", "issue_no"]
        )
        is_latest = col("issue_no") == F.max("issue_no").over(
            Window.partitionBy("month")
        )
        self._table.replace_all(
            merged_df.withColumn("is_latest", is_latest).where("is_latest")
        )


class ArrivalMonitor:
    """Maintains row and item counts in ``folder`` by month and arrival day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = Table(spark, folder, DAILY_ARRIVALS_SCHEMA)

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw rows, without filtering."""
        counts_df = raw_df.groupBy(
            "month", to_date("received_at").alias("received_day")
        ).agg(count("*").alias("row_count"), sum_or_zero("items").alias("items"))
        return start_aggregation_query(
            counts_df, self._store, self._table.root, interval
        )

    def read(self, late_after_days: int = ON_TIME_DAYS) -> DataFrame:
        """Return daily counts with each day's delay and the cumulative share of the month's rows.

        These are computed at read time, since one new row can change them for its entire month.
        """
        month_window = Window.partitionBy("month")
        delay_days = datediff("received_day", F.min("received_day").over(month_window))
        cumulative_rows = F.sum("row_count").over(month_window.orderBy("received_day"))
        return self._table.read().withColumns(
            {
                "days_after_first": delay_days,
                "late": delay_days > late_after_days,
                "share_arrived": safe_divide(
                    cumulative_rows, F.sum("row_count").over(month_window)
                ),
            }
        )

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        self._table.replace_all(
            upsert(self._table.read(), updates_df, ["month", "received_day"])
        )
