"""Aggregate raw practice-level rows to one row per month and drug presentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxtrends import schemas
from rxtrends.functions.bnf import code_at_level
from rxtrends.functions.months import month_key

# Practices with this code suffix are excluded from all metrics.
EXCLUDED_PRACTICE_SUFFIX = "998"

# Maps source extract column names to the names used in all stored tables.
COLUMN_RENAMES = {
    "bnf_chapter_plus_code": "bnf_chapter",
    "bnf_description": "bnf_name",
    "nic": "net_cost",
    "total_quantity": "quantity",
}

ROLLUP_KEYS = ("month", "bnf_code", "bnf_chapter", "bnf_name")
MEASURES = ("items", "net_cost", "actual_cost", "quantity")


def is_included_practice(suffix: str = EXCLUDED_PRACTICE_SUFFIX) -> Column:
    """Return a predicate matching non-null practice codes that do not end with ``suffix``."""
    practice = col("practice_code")
    return practice.isNotNull() & ~practice.endswith(suffix)


def exclude_practices(
    raw: DataFrame, suffix: str = EXCLUDED_PRACTICE_SUFFIX
) -> DataFrame:
    """Drop rows with a null or excluded practice code."""
    return raw.where(is_included_practice(suffix))


def with_hierarchy(df: DataFrame) -> DataFrame:
    """Add the chapter, section and subsection codes derived from ``bnf_code`` prefixes."""
    levels = ("chapter", "section", "subsection")
    return df.withColumns(
        {f"bnf_{level}_code": code_at_level(level) for level in levels}
    )


def prepare_prescribing_rows(raw: DataFrame) -> DataFrame:
    """Filter to included practices, apply the stored column names and add the drug hierarchy.

    The monthly rollup and the fact table share these columns, so an analysis that only
    sums by drug and month accepts any of the three.
    """
    return with_hierarchy(exclude_practices(raw).withColumnsRenamed(COLUMN_RENAMES))


def practice_level(raw: DataFrame) -> DataFrame:
    """Apply :func:`prepare_prescribing_rows` and conform to the practice-level table schema."""
    df = prepare_prescribing_rows(raw).withColumn("month_key", month_key())
    return df.to(schemas.PRACTICE_LEVEL)


def measure_sums() -> list[Column]:
    """Return a sum expression per measure, aliased to its name. All-null groups sum to null."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def monthly_rollup(raw: DataFrame) -> DataFrame:
    """Sum the measures across practices by month, drug code, chapter label and description.

    Partial aggregation runs before the only shuffle, so a skewed drug or month produces one row
    per task. The hierarchy codes are derived from ``bnf_code`` after the shuffle.
    """
    totals = prepare_prescribing_rows(raw).groupBy(*ROLLUP_KEYS).agg(*measure_sums())
    return with_hierarchy(totals).to(schemas.MONTHLY)
