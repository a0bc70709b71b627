"""Ad-hoc SQL over the fact table and the cohort series."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxtrends.plans.warehouse import Warehouse

TABLE_VIEWS = ("prescriptions", "population", "quarantine")


def view_name(cohort_id: str) -> str:
    """A cohort's id as an SQL name: ``spending-0501`` becomes ``spending_0501``."""
    return re.sub("[^a-z0-9]", "_", cohort_id.lower())


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views over the current warehouse contents.

    The views are ``prescriptions`` (if built), ``population``, ``quarantine``, and one view per
    cohort with the same columns as its CSV export: ``date``, ``items``, ``ItemsPer1000``.
    """
    views = {
        "population": warehouse.population.read(),
        "quarantine": warehouse.quarantine.read(),
    }
    if warehouse.prescriptions.exists():
        views["prescriptions"] = warehouse.prescriptions.read()
    else:
        warehouse.spark.catalog.dropTempView("prescriptions")
    series_df = warehouse.series.read().withColumnRenamed(
        "items_per_1000", "ItemsPer1000"
    )
    for cohort_id in warehouse.series.revisions():
        name = view_name(cohort_id)
        if name in views or name in TABLE_VIEWS:
            raise ValueError(f"Cohort {cohort_id!r} would hide the view {name}")
        views[name] = series_df.where(col("cohort") == cohort_id).drop("cohort")
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping | Sequence | None = None
) -> DataFrame:
    """Run a Spark SQL statement against the views created by :func:`register_views`.

    ``parameters`` are bound to ``:name`` or ``?`` placeholders as values, never parsed as SQL.
    """
    register_views(warehouse)
    return warehouse.spark.sql(statement, args=parameters)
