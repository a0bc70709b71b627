"""Store user-defined cohorts in the warehouse so that every run refreshes their series."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.conditions import FACT_COLUMNS, screen_definitions
from rxtrends.plans.views import TABLE_VIEWS, view_name
from rxtrends.plans.warehouse import Warehouse
from rxtrends.sources.series_csv import is_safe_filename

log = logging.getLogger(__name__)


def _filename_to_cohort_id(filename: str) -> str:
    return filename.removesuffix(".csv")


def save_cohorts(warehouse: Warehouse, definitions_df: DataFrame) -> dict[str, str]:
    """Upsert ``(filename, name, url, condition_sql)`` definitions, keyed by filename.

    A condition may reference any fact table column. Definitions with an invalid condition or
    filename are rejected and have no effect. Returns the rejection reasons by filename.
    """
    accepted, rejected = screen_definitions(definitions_df, FACT_COLUMNS)
    stored_df = warehouse.saved_cohorts.read()
    filename_by_view = dict.fromkeys(
        [*TABLE_VIEWS, *(view_name(cohort.id) for cohort in STANDARD_COHORTS)]
    )
    filename_by_view |= {
        view_name(_filename_to_cohort_id(name)): name
        for (name,) in stored_df.select("filename").collect()
    }
    valid_filenames = []
    for filename in (cohort.id for cohort in accepted):
        cohort_id = _filename_to_cohort_id(filename)
        if (
            is_safe_filename(cohort_id)
            and filename_by_view.setdefault(view_name(cohort_id), filename) == filename
        ):
            valid_filenames.append(filename)
        else:
            rejected[filename] = "its name is taken or unfit for a file"
            log.warning("Cohort %s is rejected: %s", filename, rejected[filename])
    is_upserted = col("filename").isin(valid_filenames)
    upserts_df = definitions_df.where(is_upserted).to(stored_df.schema)
    warehouse.saved_cohorts.replace_all(
        stored_df.where(~is_upserted).unionByName(upserts_df).coalesce(1)
    )
    return rejected


def saved_cohorts(warehouse: Warehouse) -> list[Cohort]:
    """Load the saved cohorts, using each filename without ``.csv`` as the cohort ID."""
    if not warehouse.saved_cohorts.exists():
        return []
    accepted = screen_definitions(warehouse.saved_cohorts.read(), FACT_COLUMNS).accepted
    return [
        replace(cohort, id=_filename_to_cohort_id(cohort.id)) for cohort in accepted
    ]


def read_saved_series(warehouse: Warehouse) -> DataFrame:
    """Read the saved cohorts' series, with ``cohort`` set to each definition's filename."""
    cohort_id = regexp_replace("filename", r"\.csv\z", "").alias("cohort")
    filenames_df = warehouse.saved_cohorts.read().select(cohort_id, "filename")
    series_df = warehouse.series.read()
    return (
        series_df.join(filenames_df, "cohort")
        .withColumn("cohort", col("filename"))
        .to(series_df.schema)
    )
