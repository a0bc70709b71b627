"""The scheduled pipeline: monthly table, fact table, cohort series, CSV export.

Each stage reads the previous stage's committed output and replaces its own atomically, so an
interrupted run can be completed by rerunning it.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort, get_unique_cohort_ids
from rxtrends.operators.population import (
    ASSUMED_POPULATION,
    extend_population,
    join_population,
    select_territory_population,
)
from rxtrends.operators.series import series_from_facts
from rxtrends.plans.ingest import FIRST_MONTH, LoadReport, backfill
from rxtrends.plans.saved_cohorts import saved_cohorts
from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import checkpointed
from rxtrends.sources.population_csv import parse_releases, read_release_lines
from rxtrends.sources.series_csv import export_series


def read_population(
    warehouse: Warehouse,
    population_file: str | None,
    assumed_population: Mapping[int, int] = ASSUMED_POPULATION,
) -> DataFrame:
    """Read England's ``(year, population)`` from a release file and append the assumed years.

    If no file is given, return the stored population, including any merged releases.
    """
    if population_file is not None:
        estimates_df = parse_releases(
            read_release_lines(warehouse.spark, population_file)
        )
        return extend_population(
            select_territory_population(estimates_df), assumed_population
        )
    stored_df = warehouse.population.read()
    if stored_df.isEmpty():
        raise ValueError(
            f"{warehouse.root} has no population yet, so a population file is needed"
        )
    return stored_df


def rebuild_facts(warehouse: Warehouse, population_df: DataFrame) -> None:
    """Rebuild the fact table by joining every stored month to its year's population.

    The population is materialized first, so invalid values fail the job before any table is
    written.
    """
    population_df = checkpointed(population_df)
    warehouse.prescriptions.replace_all(
        join_population(warehouse.monthly.read(), population_df)
    )
    warehouse.population.replace_all(population_df)


def refresh(
    warehouse: Warehouse,
    landing: str,
    population_file: str | None,
    first: date = FIRST_MONTH,
    last: date | None = None,
    assumed_population: Mapping[int, int] = ASSUMED_POPULATION,
) -> LoadReport:
    """Load the missing months in the range, then rebuild the fact table."""
    report = backfill(warehouse, landing, first, last)
    rebuild_facts(
        warehouse, read_population(warehouse, population_file, assumed_population)
    )
    return report


def extract_cohorts(
    warehouse: Warehouse, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> None:
    """Compute each cohort's series from the fact table and overwrite its partition."""
    series_df = series_from_facts(warehouse.prescriptions.read(), cohorts)
    warehouse.series.replace(series_df, get_unique_cohort_ids(cohorts))


def export_cohorts(
    warehouse: Warehouse, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> None:
    """Write the stored series to the export folder, one CSV file per cohort."""
    cohort_ids = get_unique_cohort_ids(cohorts)
    export_series(
        warehouse.series.read(cohort_ids), warehouse.export_folder, cohort_ids
    )


def refresh_series(
    warehouse: Warehouse, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> list[str]:
    """Store and export the series for ``cohorts`` and all saved cohorts, and return their IDs."""
    cohorts = [*cohorts, *saved_cohorts(warehouse)]
    extract_cohorts(warehouse, cohorts)
    export_cohorts(warehouse, cohorts)
    return get_unique_cohort_ids(cohorts)


def monthly_run(
    warehouse: Warehouse,
    landing: str,
    population_file: str | None,
    first: date = FIRST_MONTH,
    last: date | None = None,
    assumed_population: Mapping[int, int] = ASSUMED_POPULATION,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
) -> LoadReport:
    """Run the full pipeline, from ingesting extracts to exporting the series."""
    report = refresh(
        warehouse, landing, population_file, first, last, assumed_population
    )
    refresh_series(warehouse, cohorts)
    return report
