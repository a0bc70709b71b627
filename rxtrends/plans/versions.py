"""Version history (SCD Type 2) of the cohort series, for point-in-time queries.

The values for a given day use only rows received by the end of that day. Each month comes from the
highest issue with at least one received row, even if that row belongs to an excluded practice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lead,
    row_number,
    to_date,
    zeroifnull,
)

from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.rollup import prepare_prescribing_rows
from rxtrends.operators.series import items_by_cohort
from rxtrends.schemas import DATE, INT, LONG, TEXT, build_schema
from rxtrends.sources.table import Table

VERSIONS_SCHEMA = build_schema(
    cohort=TEXT, date=DATE, valid_from=DATE, valid_to=DATE, issue_no=INT, items=LONG
)


def build_series_versions(
    issues_df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Return one row per cohort, month and interval with unchanged ``issue_no`` and ``items``.

    ``valid_to`` is exclusive, and null for the current version. Rows are aggregated by arrival
    date before sorting, so window sizes scale with the number of days rather than input rows.
    """
    dated_df = issues_df.withColumn("valid_from", to_date("received_at"))
    issue_window = Window.partitionBy("month").orderBy("issue_no")
    higher_issues_window = issue_window.rowsBetween(1, Window.unboundedFollowing)
    issue_validity_df = (
        dated_df.groupBy("month", "issue_no")
        .agg(F.min("valid_from").alias("known_from"))
        .select(
            "month",
            "issue_no",
            F.min("known_from").over(higher_issues_window).alias("superseded"),
        )
    )
    day_window = Window.partitionBy("cohort", "month", "issue_no").orderBy("valid_from")
    items_delta = zeroifnull("items")
    return (
        items_by_cohort(
            prepare_prescribing_rows(dated_df),
            cohorts,
            by=("month", "issue_no", "valid_from"),
        )
        .join(issue_validity_df, ["month", "issue_no"])
        .where(isnull("superseded") | (col("valid_from") < col("superseded")))
        .withColumn(
            "is_change", (row_number().over(day_window) == 1) | (items_delta != 0)
        )
        .withColumn("items", F.sum(items_delta).over(day_window))
        .where("is_change")
        .withColumn(
            "valid_to", coalesce(lead("valid_from").over(day_window), "superseded")
        )
        .withColumnRenamed("month", "date")
        .to(VERSIONS_SCHEMA)
    )


class SeriesHistory:
    """The series version history table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = Table(
            spark, root, VERSIONS_SCHEMA, partition_by="cohort", sort_by=["valid_from"]
        )

    def rebuild(
        self, issues_df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
    ) -> None:
        """Rebuild the history from raw rows with an ``issue_no`` column."""
        self._table.replace_all(build_series_versions(issues_df, cohorts))

    def read(self) -> DataFrame:
        return self._table.read()

    def as_of(self, day: date) -> DataFrame:
        """Return ``(cohort, date, issue_no, items)`` as of the end of ``day``."""
        not_expired = isnull("valid_to") | (col("valid_to") > day)
        snapshot_df = self.read().where((col("valid_from") <= day) & not_expired)
        return snapshot_df.drop("valid_from", "valid_to")
