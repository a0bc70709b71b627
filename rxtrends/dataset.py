"""Readers for a folder of input tables, each stored as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxtrends import schemas
from rxtrends.operators.population import (
    join_population,
    override_population,
    select_territory_population,
)
from rxtrends.operators.rollup import monthly_rollup, prepare_prescribing_rows
from rxtrends.sources.files import escape_glob_path


def with_first_issue(
    raw_df: DataFrame, reissues_df: DataFrame | None = None
) -> DataFrame:
    """Set ``issue_no`` to 1 on ``raw_df`` and union it with any reissues."""
    first_issue_df = raw_df.withColumn("issue_no", lit(1))
    return (
        first_issue_df
        if reissues_df is None
        else first_issue_df.unionByName(reissues_df)
    )


@dataclass(frozen=True)
class Dataset:
    """Reader for :data:`rxtrends.schemas.INPUT_TABLES` and commonly used derived DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        path = escape_glob_path(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[name])
        # A file source requires a directory or a glob. Use a glob so a single file also matches.
        glob_pattern = f"{escape_glob_path(self.folder)}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            glob_pattern
        )

    def raw(self) -> DataFrame:
        """Return the first issue of every month, unfiltered."""
        return self.table("epd_raw")

    def issues(self) -> DataFrame:
        """Return all issues of every month, unfiltered, with their ``issue_no``."""
        return with_first_issue(self.raw(), self.table("epd_reissues"))

    def rows(self) -> DataFrame:
        """Return the filtered practice-level rows, using the stored column names."""
        return prepare_prescribing_rows(self.raw())

    def population(self) -> DataFrame:
        """Return England's ``(year, population)``, published or assumed."""
        return override_population(
            select_territory_population(self.table("population_estimates"))
        )

    def facts(self) -> DataFrame:
        """Return the monthly rollup joined with each year's population."""
        return join_population(monthly_rollup(self.raw()), self.population())
