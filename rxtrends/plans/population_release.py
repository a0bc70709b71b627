"""Apply a new population release without rebuilding the whole fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, max_by

from rxtrends.functions.numbers import per_1000, sum_or_zero
from rxtrends.operators.population import join_population, select_territory_population
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import checkpointed
from rxtrends.sources.population_csv import parse_releases


def parse_release_figures(lines_df: DataFrame, territory: str = "enpop") -> DataFrame:
    """Parse one release into ``(year, population)``, keeping the last positive value per year."""
    latest_df = (
        parse_releases(lines_df)
        .where(col(territory) > 0)
        .groupBy("cdid")
        .agg(max_by(territory, "line_no").alias(territory))
    )
    return select_territory_population(latest_df, territory)


def apply_release(warehouse: Warehouse, release_df: DataFrame) -> DataFrame:
    """Upsert ``release_df`` into the population table and rewrite the affected fact partitions.

    Changed years are rebuilt from the monthly table, which adds months that previously had no
    population. The population table is written last, so a retry after a failure detects the same
    changes. Returns ``(year, old_population, new_population)`` for the changed years.
    """
    old = col("old_population")
    new = col("new_population")
    stored_df = warehouse.population.read().withColumnRenamed(
        "population", "old_population"
    )
    merged_df = checkpointed(
        stored_df.join(
            release_df.withColumnRenamed("population", "new_population"), "year", "full"
        )
    )
    population_df = merged_df.select("year", coalesce(new, old).alias("population"))
    changes_df = merged_df.where(new.isNotNull() & ~new.eqNullSafe(old))
    if years := set(changes_df.agg(collect_set("year")).first()[0]):
        months = [
            month for month in warehouse.monthly.revisions() if month.year in years
        ]
        facts_df = join_population(warehouse.monthly.read(months), population_df)
        warehouse.prescriptions.replace(facts_df, years)
        warehouse.population.replace_all(population_df)
    return changes_df


def compute_restated_rates(facts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each section's old and new monthly rates for changes from :func:`apply_release`."""
    return (
        filter_coded_rows(facts_df)
        .join(changes_df, "year")
        .groupBy("bnf_section_code", "month", "old_population", "new_population")
        .agg(sum_or_zero("items").alias("items"))
        .select(
            "bnf_section_code",
            "month",
            "items",
            "old_population",
            "new_population",
            per_1000("items", "old_population").alias("old_items_per_1000"),
            per_1000("items", "new_population").alias("new_items_per_1000"),
        )
    )
