"""Quality checks for raw rows, and reconciliation of their totals with the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from rxtrends import schemas
from rxtrends.functions.bnf import is_valid_code
from rxtrends.functions.months import month_array
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.operators.rollup import (
    EXCLUDED_PRACTICE_SUFFIX,
    MEASURES,
    COLUMN_RENAMES,
    is_included_practice,
    measure_sums,
)
from rxtrends.operators.totals import get_distinct_months
from rxtrends.session import checkpointed


def _hash_columns(columns: list[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns``, including null flags as xxhash64 skips nulls."""
    hash_inputs = [*map(col, columns), *map(isnull, columns)]
    return [xxhash64(lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in (1, 2)]


def profile_data_quality(raw_df: DataFrame) -> DataFrame:
    """Count the total rows and the rows with each data quality issue, per month.

    Rows are duplicates if they match on every column except ``received_at``. Within a month they
    are compared by a 128-bit hash, which is much cheaper to shuffle than the full row and avoids
    skew by distributing even a single practice's month across the cluster. This is the only
    row-level shuffle: row and issue counts are aggregated per practice in a separate pass, so
    ``raw_df`` is scanned twice.
    """
    practice_code = col("practice_code")
    measures = ("items", "nic", "actual_cost", "total_quantity")
    failure_conditions = {
        "null_practice": practice_code.isNull(),
        "excluded_practice": practice_code.endswith(EXCLUDED_PRACTICE_SUFFIX),
        "bad_code": ~is_valid_code(),
        "null_description": isnull("bnf_description"),
        "null_measure": greatest(*map(isnull, measures)),
        "negative_items": col("items") < 0,
    }
    failure_counts = [
        sum_or_zero(lit(1), where=condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    practice_counts_df = raw_df.groupBy("month", practice_code).agg(
        count("*").alias("row_count"), *failure_counts
    )
    distinct_counts_df = (
        raw_df.select("month", *_hash_columns(raw_df.drop("received_at").columns))
        .distinct()
        .groupBy("month")
        .agg(count("*").alias("different_rows"))
    )
    return (
        practice_counts_df.unionByName(distinct_counts_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("practice_code").alias("practices"),
            *(F.sum(name).alias(name) for name in failure_conditions),
            (F.sum("row_count") - F.sum("different_rows")).alias("surplus_copies"),
        )
    )


def reconcile_totals(
    raw_df: DataFrame, monthly_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Reconcile each measure's monthly total across the raw, rollup and fact stages.

    Each stage is aggregated independently. If the stages are consistent, ``raw_total`` equals
    ``excluded_total + no_population_total + fact_total`` exactly.
    """

    def aggregate_stage(df: DataFrame, stage: Column | str) -> DataFrame:
        return df.groupBy("month", lit(stage).alias("stage")).agg(*measure_sums())

    def sum_stages(*stages: str) -> Column:
        return sum_or_zero("amount", where=col("stage").isin(*stages)).cast(
            schemas.AMOUNT_TOTAL
        )

    inclusion_status = when(is_included_practice(), "kept").otherwise("excluded")
    totals = {
        "raw_total": sum_stages("kept", "excluded"),
        "excluded_total": sum_stages("excluded"),
        "rolled_up_total": sum_stages("rolled_up"),
        "no_population_total": (sum_stages("rolled_up") - sum_stages("fact")).cast(
            schemas.AMOUNT_TOTAL
        ),
        "fact_total": sum_stages("fact"),
    }
    return (
        aggregate_stage(raw_df.withColumnsRenamed(COLUMN_RENAMES), inclusion_status)
        .unionByName(aggregate_stage(monthly_df, "rolled_up"))
        .unionByName(aggregate_stage(facts_df, "fact"))
        .unpivot(["month", "stage"], list(MEASURES), "measure", "amount")
        .groupBy("month", "measure")
        .agg(*(column.alias(name) for name, column in totals.items()))
    )


def find_reporting_gaps(df: DataFrame) -> DataFrame:
    """Find runs of missing months between a practice's consecutive reports.

    Only months in which at least one practice reported are considered, so a month without an
    extract neither creates a gap nor splits one.
    """
    reported_months = sort_array(collect_set("month")).alias("months")
    reports_df = checkpointed(df.groupBy("practice_code").agg(reported_months))
    calendar = month_array(
        get_distinct_months(reports_df.select(explode("months").alias("month")))
    )
    month_indices = transform(
        "months", lambda month: array_position(calendar, month).cast("int")
    )
    adjacent_pairs = arrays_zip("places", F.slice("places", 2, size("places")))
    index = col("place")
    next_index = col("next_place")
    return (
        reports_df.withColumn("places", month_indices)
        .select("practice_code", inline(adjacent_pairs).alias("place", "next_place"))
        .where(next_index > index + 1)
        .select(
            "practice_code",
            element_at(calendar, index + 1).alias("gap_start"),
            element_at(calendar, next_index - 1).alias("gap_end"),
            (next_index - index - 1).alias("months_missing"),
        )
    )
