"""Warehouse folder layout and table definitions."""

from pyspark.sql import SparkSession

from rxtrends import schemas
from rxtrends.session import new_scratch_path
from rxtrends.sources.table import Table


class Warehouse:
    """The tables and exports that the monthly pipeline writes under ``root``.

    Attributes:
        monthly: The roll-up, partitioned by month. A month's revision is its source issue number.
        quarantine: Invalid CSV lines rejected during ingestion, partitioned by year.
        practice_level: Unaggregated rows for included practices, partitioned by month.
        prescriptions: The fact table (the roll-up joined to population), partitioned by year.
        population: The population figures used to build the fact table.
        series: The cohorts' monthly series, partitioned by cohort.
        saved_cohorts: User-defined cohorts, whose series are refreshed on every run.
        export_folder: The output folder for the series CSV files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.monthly = Table(
            spark,
            f"{root}/monthly",
            schemas.MONTHLY,
            partition_by="month",
            sort_by=["bnf_code"],
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            schemas.QUARANTINE,
            partition_by="year",
            layout="balanced",
        )
        self.practice_level = Table(
            spark,
            f"{root}/practices",
            schemas.PRACTICE_LEVEL,
            "month",
            layout="as_held",
        )
        self.prescriptions = Table(
            spark,
            f"{root}/prescriptions",
            schemas.FACTS,
            partition_by="year",
            sort_by=["bnf_code"],
            layout="balanced",
            required=True,
        )
        self.population = Table(spark, f"{root}/population", schemas.POPULATION)
        self.series = Table(
            spark,
            f"{root}/series",
            schemas.SERIES,
            partition_by="cohort",
            sort_by=["date"],
        )
        self.saved_cohorts = Table(
            spark, f"{root}/cohorts", schemas.INPUT_TABLES["cohort_defs"]
        )
        self.export_folder = f"{root}/export"

    def unused_folders(self) -> list[str]:
        """List the folders left by superseded or incomplete writes across all tables."""
        return [folder for table in self._tables() for folder in table.unused_folders()]

    def expire(self) -> list[str]:
        """Delete the unused folders written by this instance and return their paths."""
        return [folder for table in self._tables() for folder in table.expire()]

    def _tables(self) -> list[Table]:
        return [value for value in vars(self).values() if isinstance(value, Table)]

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))
