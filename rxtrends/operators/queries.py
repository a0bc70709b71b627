"""Entry points for running the core transformations on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rxtrends.dataset import Dataset
from rxtrends.operators import cohorts, rollup, series
from rxtrends.operators.code_lists import code_list_series
from rxtrends.operators.cohorts import AMOXICILLIN, ANTIBACTERIALS, Cohort
from rxtrends.operators.conditions import screen_definitions


def exclude_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows, dropping unknown and excluded practices."""
    return rollup.exclude_practices(Dataset(spark, data_dir).raw())


def derive_bnf_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return included practices' rows with month key and chapter, section and subsection codes."""
    return rollup.practice_level(Dataset(spark, data_dir).raw())


def monthly_drug_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum items, costs and quantity per month and drug presentation."""
    return rollup.monthly_rollup(Dataset(spark, data_dir).raw())


def join_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: the monthly rollup inner-joined to population by year."""
    return Dataset(spark, data_dir).facts()


def filter_bnf_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to one hierarchy node, the antibacterial section."""
    return Dataset(spark, data_dir).facts().where(ANTIBACTERIALS.predicate())


def filter_chemical_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to all presentations of one chemical, amoxicillin."""
    return cohorts.filter_cohort_totals(Dataset(spark, data_dir).facts(), AMOXICILLIN)


def exclude_strep_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to antibacterials not covered by the Strep A guidance."""
    return cohorts.filter_cohort_totals(
        Dataset(spark, data_dir).facts(), ANTIBACTERIALS.without_strep_a()
    )


def filter_liquid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table to rows whose description indicates a liquid form."""
    liquids = Cohort("liquids", "All liquid forms", liquid_only=True)
    return cohorts.filter_cohort_totals(Dataset(spark, data_dir).facts(), liquids)


def tag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row once per matching standard cohort, as a breakdown of each series."""
    tagged = cohorts.tag_cohorts(Dataset(spark, data_dir).facts())
    return tagged.select("cohort", *rollup.ROLLUP_KEYS, "items")


def cohort_monthly_items(
    spark: SparkSession, data_dir: str, cohort: Cohort = ANTIBACTERIALS
) -> DataFrame:
    """Return a cohort's monthly items, including months without a population estimate."""
    totals = series.monthly_items(Dataset(spark, data_dir).rows(), cohort)
    return totals.withColumnRenamed("month", "date")


def items_per_1000(
    spark: SparkSession, data_dir: str, cohort: Cohort = ANTIBACTERIALS
) -> DataFrame:
    """Return a cohort's monthly items and items per 1,000 people, sorted by date."""
    data = Dataset(spark, data_dir)
    return series.single_cohort_series(data.rows(), data.population(), cohort)


def all_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the sixteen standard cohorts."""
    data = Dataset(spark, data_dir)
    return series.cohort_series(data.rows(), data.population())


def cohorts_excl_strep_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the three cohorts that exclude the Strep A chemicals."""
    data = Dataset(spark, data_dir)
    return series.cohort_series(data.rows(), data.population(), cohorts.WITHOUT_STREP_A)


def cohorts_liquid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the eight liquid-only cohorts."""
    data = Dataset(spark, data_dir)
    return series.cohort_series(data.rows(), data.population(), cohorts.LIQUID_ONLY)


def series_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard series sorted by cohort and date, with a zero-based index per cohort."""
    return series.with_ordinal(all_cohort_series(spark, data_dir)).orderBy(
        "cohort", "date"
    )


def condition_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for cohorts defined by SQL filters, logging rejected definitions."""
    data = Dataset(spark, data_dir)
    accepted = screen_definitions(data.table("cohort_defs")).accepted
    series_df = series.cohort_series(data.rows(), data.population(), accepted)
    return series_df.withColumnRenamed("cohort", "filename")


def code_list_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for cohorts defined by lists of code prefixes."""
    data = Dataset(spark, data_dir)
    return code_list_series(data.rows(), data.population(), data.table("cohort_codes"))
