"""Entry points that run the quality checks on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxtrends.dataset import Dataset
from rxtrends.operators.population import join_population
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.quality import cohort_checks, code_repair, deliveries, raw_rows, revisions
from rxtrends.session import checkpointed, new_scratch_path


def check_month_sources(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2014, 1, 1),
    last: date = date(2024, 2, 1),
) -> DataFrame:
    """Check that each month in the range has exactly one usable source file."""
    dataset = Dataset(spark, data_dir)
    files_df = dataset.table("epd_files")
    lines_df = dataset.table("epd_lines")
    return deliveries.check_month_sources(files_df, lines_df, first, last)


def quarantine_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed CSV lines to a quarantine table with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    files_df = dataset.table("epd_files")
    lines_df = dataset.table("epd_lines")
    return deliveries.quarantine(
        files_df, lines_df, new_scratch_path(spark, "quarantine")
    )


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, malformed codes, negative items and duplicate rows per month."""
    return raw_rows.profile_data_quality(Dataset(spark, data_dir).raw())


def reconcile_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup and the population join, and reconcile the amounts dropped at each stage."""
    dataset = Dataset(spark, data_dir)
    monthly_df = checkpointed(monthly_rollup(dataset.raw()))
    facts_df = join_population(monthly_df, dataset.population())
    return raw_rows.reconcile_totals(dataset.raw(), monthly_df, facts_df)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs added, removed or changed by each reissue of a month."""
    return revisions.compute_revision_impact(Dataset(spark, data_dir).issues())


def code_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items missing from each standard series due to null, padded or truncated codes."""
    return code_repair.compute_repair_impact(Dataset(spark, data_dir).rows())


def practice_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months between each practice's reports."""
    return raw_rows.find_reporting_gaps(Dataset(spark, data_dir).rows())


def cohort_nesting_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each standard cohort's monthly items do not exceed its parent's."""
    return cohort_checks.check_cohort_nesting(Dataset(spark, data_dir).rows())


def liquid_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the liquid filter with less strict variants for each description."""
    return cohort_checks.audit_liquid_filter(Dataset(spark, data_dir).rows())


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between code list cohorts to avoid double counting across series."""
    dataset = Dataset(spark, data_dir)
    return cohort_checks.compute_code_list_overlap(
        dataset.rows(), dataset.table("cohort_codes")
    )


def closest_cohort_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three overlaps for each code list cohort to detect near-duplicate lists."""
    dataset = Dataset(spark, data_dir)
    return cohort_checks.find_top_overlaps(
        dataset.rows(), dataset.table("cohort_codes")
    )
