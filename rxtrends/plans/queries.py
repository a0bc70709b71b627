"""Batch job entry points that run on a folder of input tables.

Each job builds its own warehouse in the cluster's shared folder and returns the data it wrote.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtrends.dataset import Dataset, with_first_issue
from rxtrends.operators import seasonal
from rxtrends.operators.cohorts import (
    ANTIBACTERIALS,
    STANDARD_COHORTS,
    get_unique_cohort_ids,
)
from rxtrends.operators.population import join_population
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.operators.series import cohort_series
from rxtrends.plans import issues, population_release, refresh, saved_cohorts, views
from rxtrends.plans.dictionary import DrugDictionary
from rxtrends.plans.ingest import describe_load
from rxtrends.plans.practice_level import store_practice_level
from rxtrends.plans.publication import Publication
from rxtrends.plans.versions import SeriesHistory
from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import create_local_dataframe, new_scratch_path
from rxtrends.sources.series_csv import export_series, read_series

SUBSECTION_BREAKDOWN_SQL = """
    WITH subsections AS (
        SELECT month, bnf_subsection_code,
               sum(items) AS items,
               CAST(sum(net_cost) AS DECIMAL(28, 5)) AS net_cost,
               CAST(sum(actual_cost) AS DECIMAL(28, 5)) AS actual_cost,
               CAST(sum(quantity) AS DECIMAL(28, 5)) AS quantity
        FROM prescriptions
        WHERE bnf_section_code = :section
        GROUP BY month, bnf_subsection_code
    )
    SELECT subsections.*,
           whole.items AS cohort_items,
           try_divide(subsections.items, whole.items) AS item_share
    FROM subsections JOIN spending_0501 AS whole ON whole.date = subsections.month
"""

# Examples of what saved cohort conditions support: functions, ESCAPE and measure columns.
EXAMPLE_CONDITIONS = {
    "x1": "substr(bnf_code,1,4)='0501' AND lower(bnf_name) REGEXP ('susp')",
    "x2": "bnf_name LIKE '%!%%' ESCAPE '!'",
    "x3": "length(trim(bnf_code)) NOT IN (11,15)",
    "x4": "year>=2020 AND coalesce(net_cost,0)>10*items",
}
# Inclusive cutoff month for the initial load in jobs that run multiple refreshes.
FIRST_REFRESH_UNTIL = date(2021, 12, 1)


def _build_warehouse_with_facts(data: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.prescriptions.replace_all(data.facts())
    return warehouse


def _refresh_facts(warehouse: Warehouse, data: Dataset, raw_df: DataFrame) -> None:
    warehouse.prescriptions.replace_all(
        join_population(monthly_rollup(raw_df), data.population())
    )


def _build_warehouse_with_monthly_store(data: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.monthly.replace_all(monthly_rollup(data.raw()))
    return warehouse


def write_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roll-up as Parquet partitioned by month, and read the full table back."""
    return _build_warehouse_with_monthly_store(Dataset(spark, data_dir)).monthly.read()


def write_practice_level_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write included practices' rows by month, for analyses at a finer grain than the roll-up."""
    warehouse = Warehouse.scratch(spark)
    store_practice_level(warehouse, Dataset(spark, data_dir).raw())
    return warehouse.practice_level.read()


def load_pending_months(
    spark: SparkSession, data_dir: str, first_load_until: date = date(2023, 2, 1)
) -> DataFrame:
    """Run an initial load, then report the months added by an incremental load of all issues."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df = with_first_issue(data.raw()).where(col("month") <= first_load_until)
    issues.load_pending(warehouse, initial_df)
    return describe_load(warehouse, issues.load_pending(warehouse, data.issues()))


def reload_revised_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first issues, then overwrite each reissued month with its latest issue."""
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_monthly_store(data)
    issues.reload_revised(warehouse, data.table("epd_reissues"))
    return issues.read_monthly_with_issues(warehouse)


def extract_cohort_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then compute and store the standard cohorts' series from it."""
    warehouse = _build_warehouse_with_facts(Dataset(spark, data_dir))
    refresh.extract_cohorts(warehouse)
    return warehouse.series.read()


def export_series_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each standard cohort's series as a CSV file in ``folder``, and read the files back."""
    data = Dataset(spark, data_dir)
    cohort_ids = get_unique_cohort_ids(STANDARD_COHORTS)
    folder = folder or new_scratch_path(spark, "export")
    export_series(cohort_series(data.rows(), data.population()), folder, cohort_ids)
    return read_series(spark, folder, cohort_ids)


def pivot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each exported series into a month-by-year matrix of items."""
    series_df = export_series_csv(spark, data_dir)
    return seasonal.seasonal_matrix(series_df, "items", seasonal.REPORT_YEARS)


def pivot_items_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each exported series into a month-by-year matrix of items per 1,000 people."""
    series_df = export_series_csv(spark, data_dir)
    return seasonal.seasonal_matrix(series_df, "items_per_1000", seasonal.REPORT_YEARS)


def seasonal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the exported monthly rates into one labelled chart line per cohort and year."""
    return seasonal.seasonal_lines(export_series_csv(spark, data_dir))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and series tables, then query the views for antibacterials by subsection."""
    warehouse = _build_warehouse_with_facts(Dataset(spark, data_dir))
    refresh.extract_cohorts(warehouse)
    return views.run_sql(
        warehouse, SUBSECTION_BREAKDOWN_SQL, {"section": ANTIBACTERIALS.prefix}
    )


def publish_plain_facts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the facts as plain Parquet after each of three refreshes, keeping only the last."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publication = Publication(
        warehouse.prescriptions, folder or new_scratch_path(spark, "published")
    )
    initial_df = data.raw().where(col("month") <= FIRST_REFRESH_UNTIL)
    revised_df = issues.filter_issue_rows(
        data.issues(), issues.get_latest_issues(data.issues())
    )
    for raw_df in (initial_df, data.raw(), revised_df):
        _refresh_facts(warehouse, data, raw_df)
        publication.publish()
    for path in warehouse.expire() + publication.expire():
        logging.getLogger(__name__).info("Removed the superseded %s", path)
    return publication.read()


def renew_saved_cohorts(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str] = EXAMPLE_CONDITIONS,
) -> DataFrame:
    """Save user-defined cohorts once, then recompute their series in each of two refreshes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    definitions_df = data.table("cohort_defs")
    extra_definitions = [
        (name, None, None, condition) for name, condition in conditions.items()
    ]
    saved_cohorts.save_cohorts(warehouse, definitions_df)
    saved_cohorts.save_cohorts(
        warehouse,
        create_local_dataframe(spark, extra_definitions, definitions_df.schema),
    )
    for raw_df in (data.raw().where(col("month") <= FIRST_REFRESH_UNTIL), data.raw()):
        _refresh_facts(warehouse, data, raw_df)
        refresh.refresh_series(warehouse, cohorts=())
    return saved_cohorts.read_saved_series(warehouse)


def series_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of the standard series across late-arriving rows and reissues."""
    history = SeriesHistory(spark, new_scratch_path(spark, "series-history"))
    history.rebuild(Dataset(spark, data_dir).issues())
    return history.read()


def upsert_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standard series, merge the reissued months, and report each row's merge action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    population_df = data.population()
    warehouse.series.replace_all(cohort_series(data.rows(), population_df))
    return issues.merge_reissued_series(
        warehouse, data.table("epd_reissues"), population_df
    )


def upsert_population_release(
    spark: SparkSession, data_dir: str, release_name: str = "pop_next.csv"
) -> DataFrame:
    """Build the fact table, apply a new population release, and return the restated rates."""
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_monthly_store(data)
    refresh.rebuild_facts(warehouse, data.population())
    lines_df = data.table("population_lines").where(col("file_name") == release_name)
    changes_df = population_release.apply_release(
        warehouse, population_release.parse_release_figures(lines_df)
    )
    return population_release.compute_restated_rates(
        warehouse.prescriptions.read(), changes_df
    )


def upsert_drug_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each year's rows into a table of drug codes with current names and date ranges."""
    dictionary = DrugDictionary(spark, new_scratch_path(spark, "dictionary"))
    dictionary.merge(Dataset(spark, data_dir).rows())
    return dictionary.read()
