"""CLI command handlers. Each returns an exit code.

The exit code is 1 if a requested month failed to load or a cohort was rejected. The remaining
months and cohorts are still processed.
"""

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rxtrends.dataset import Dataset
from rxtrends.operators.seasonal import seasonal_matrix
from rxtrends.plans import ingest, issues, population_release, refresh, views
from rxtrends.plans.publication import Publication
from rxtrends.plans.saved_cohorts import save_cohorts
from rxtrends.plans.warehouse import Warehouse
from rxtrends.sources.population_csv import read_release_lines
from rxtrends.sources.series_csv import read_series
from rxtrends.streaming.landed_files import LandingWatcher

QUERY_PACKAGES = ("operators", "plans", "streaming", "quality", "analytics", "models")


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``queries`` modules of ``packages`` (default: all), by name."""
    modules = [
        import_module(f"rxtrends.{name}.queries") for name in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _report_exit_code(report: ingest.LoadReport) -> int:
    print(report)
    return 1 if report.failed else 0


def _output_result(result_df: DataFrame, args: Namespace) -> int:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def ingest_month(spark: SparkSession, args: Namespace) -> int:
    """Load one month's extract into the monthly store."""
    warehouse = Warehouse(spark, args.output)
    report = ingest.ingest_month(
        warehouse, args.landing, args.year, args.month, args.reload
    )
    return _report_exit_code(report)


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Load a range of months into the monthly store."""
    warehouse = Warehouse(spark, args.output)
    return _report_exit_code(
        ingest.backfill(warehouse, args.landing, args.first, args.last, args.reload)
    )


def rebuild(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the fact table from the monthly store."""
    warehouse = Warehouse(spark, args.output)
    population_df = refresh.read_population(
        warehouse, args.population, dict(args.assume)
    )
    refresh.rebuild_facts(warehouse, population_df)
    return 0


def refresh_facts(spark: SparkSession, args: Namespace) -> int:
    """Load the missing months, then rebuild the fact table."""
    inputs = args.landing, args.population, args.first, args.last, dict(args.assume)
    return _report_exit_code(refresh.refresh(Warehouse(spark, args.output), *inputs))


def extract(spark: SparkSession, args: Namespace) -> int:
    """Store and export the time series for all standard and saved cohorts."""
    warehouse = Warehouse(spark, args.output)
    rejected = {}
    if args.definitions:
        rejected = save_cohorts(warehouse, spark.read.parquet(args.definitions))
    refreshed = refresh.refresh_series(warehouse)
    print(
        f"{len(refreshed)} series exported to {warehouse.export_folder}, {len(rejected)} rejected"
    )
    return 1 if rejected else 0


def publish(spark: SparkSession, args: Namespace) -> int:
    """Publish the fact table as plain Parquet, replacing the previously published version."""
    Publication(Warehouse(spark, args.output).prescriptions, args.to).publish()
    return 0


def superseded(spark: SparkSession, args: Namespace) -> int:
    """List superseded data paths, one per line, for a retention job."""
    warehouse = Warehouse(spark, args.output)
    published_paths = (
        Publication(warehouse.prescriptions, args.to).superseded() if args.to else []
    )
    for path in warehouse.unused_folders() + published_paths:
        print(path)
    return 0


def monthly_run(spark: SparkSession, args: Namespace) -> int:
    """Run the full monthly pipeline, from ingesting extracts to exporting time series."""
    inputs = args.landing, args.population, args.first, args.last, dict(args.assume)
    report = refresh.monthly_run(Warehouse(spark, args.output), *inputs)
    if args.to:
        publish(spark, args)
    return _report_exit_code(report)


def take_reissues(spark: SparkSession, args: Namespace) -> int:
    """Reload stored months that have a newer issue in the epd_reissues table."""
    reissues_df = Dataset(spark, args.data).table("epd_reissues")
    return _report_exit_code(
        issues.reload_revised(Warehouse(spark, args.output), reissues_df)
    )


def take_release(spark: SparkSession, args: Namespace) -> int:
    """Merge a new population release into the fact table and show the changed years."""
    estimates_df = population_release.parse_release_figures(
        read_release_lines(spark, args.release)
    )
    return _output_result(
        population_release.apply_release(Warehouse(spark, args.output), estimates_df),
        args,
    )


def watch(spark: SparkSession, args: Namespace) -> int:
    """Incrementally load new extracts from the landing folder."""
    watcher = LandingWatcher(Warehouse(spark, args.output))
    watcher.follow(args.landing, interval=args.every).awaitTermination()
    return 0


def follow(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job on the rows added since its last run."""
    job = discover_queries("streaming")[args.name]
    return _output_result(
        job(spark, args.data, f"{args.output}/{args.name}", args.every), args
    )


def matrix(spark: SparkSession, args: Namespace) -> int:
    """Pivot an exported time series by calendar month and year."""
    series_df = read_series(
        spark, Warehouse(spark, args.output).export_folder, [args.cohort]
    )
    return _output_result(seasonal_matrix(series_df, args.value), args)


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run a SQL statement against the stored tables and time series."""
    result_df = views.run_sql(
        Warehouse(spark, args.output), args.statement, dict(args.param)
    )
    return _output_result(result_df, args)


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query on a folder of input tables."""
    return _output_result(discover_queries()[args.name](spark, args.data), args)
