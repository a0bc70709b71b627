"""Incrementally update cohort series from a stream of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rxtrends import schemas
from rxtrends.functions.numbers import per_1000
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort, build_pushdown_filter
from rxtrends.operators.population import join_population
from rxtrends.operators.rollup import prepare_prescribing_rows
from rxtrends.operators.series import items_by_cohort
from rxtrends.sources.table import Table
from rxtrends.streaming.runner import start

# ``batch_id`` identifies the last micro-batch that updated the row.
LIVE_SERIES_SCHEMA = schemas.build_schema(
    *schemas.SERIES, population=schemas.LONG, batch_id=schemas.LONG
)


class LiveSeries:
    """Maintains cohort series in ``folder`` over all rows received so far.

    Each micro-batch is aggregated by drug, matched to cohorts and merged into the stored series.
    A streaming aggregation by cohort would have to evaluate the cohort conditions on every row.
    """

    def __init__(
        self,
        folder: str,
        population: DataFrame,
        cohorts: Sequence[Cohort] = STANDARD_COHORTS,
    ) -> None:
        self._points = Table(population.sparkSession, folder, LIVE_SERIES_SCHEMA)
        self._population = population
        self._cohorts = cohorts

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw rows. Late data is never dropped."""
        filtered_df = prepare_prescribing_rows(raw_df).where(
            build_pushdown_filter(self._cohorts)
        )
        projected_df = filtered_df.select("month", "bnf_code", "bnf_name", "items")
        return start(projected_df, self._merge, self._points.root, interval)

    def read(self) -> DataFrame:
        """``(cohort, date, items, items_per_1000)`` as of the last batch.

        The points of a year without a population are kept, and shown once a batch finds one.
        """
        return (
            self._points.read().where(col("population").isNotNull()).to(schemas.SERIES)
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._points.read().select("cohort", "date", "items", "batch_id")
        if not existing_df.where(col("batch_id") == batch_id).isEmpty():
            return
        incoming_df = items_by_cohort(batch_df, self._cohorts).withColumn(
            "batch_id", lit(batch_id)
        )
        totals_df = (
            incoming_df.unionByName(existing_df.withColumnRenamed("date", "month"))
            .groupBy("cohort", "month")
            .agg(F.sum("items").alias("items"), F.max("batch_id").alias("batch_id"))
        )
        self._points.replace_all(
            join_population(totals_df, self._population, "left")
            .withColumn("items_per_1000", per_1000("items"))
            .withColumnRenamed("month", "date")
        )
