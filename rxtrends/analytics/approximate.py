"""Approximate queries for non-additive metrics, using bounded-size sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    xxhash64,
    year,
)

from rxtrends.functions.bnf import extract_chemical_code
from rxtrends.functions.months import month_index
from rxtrends.functions.numbers import safe_divide, sum_or_zero
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.schemas import BINARY, DATE, DOUBLE, LONG, TEXT, build_schema
from rxtrends.sources.table import Table

REACH_SKETCH_SCHEMA = build_schema(chemical=TEXT, month=DATE, sketch=BINARY)
SAMPLE_SCHEMA = build_schema(
    month=DATE,
    practice_code=TEXT,
    bnf_code=TEXT,
    bnf_section_code=TEXT,
    items=LONG,
    weight=DOUBLE,
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def store_reach_sketches(prescriptions: DataFrame, path: str) -> Table:
    """Store a mergeable HyperLogLog sketch of prescribing practices per chemical and month."""
    sketch = hll_sketch_agg(xxhash64("practice_code"), SKETCH_BITS).alias("sketch")
    table = get_reach_sketch_table(prescriptions.sparkSession, path)
    table.replace_all(
        filter_coded_rows(prescriptions)
        .groupBy(extract_chemical_code().alias("chemical"), "month")
        .agg(sketch)
    )
    return table


def get_reach_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the reach sketch table at ``path``."""
    return Table(spark, path, REACH_SKETCH_SCHEMA)


def estimate_rolling_reach(sketches: DataFrame, window_months: int = 12) -> DataFrame:
    """Estimate distinct prescribing practices per chemical over the trailing ``window_months``."""
    window = (
        Window.partitionBy("chemical")
        .orderBy(month_index())
        .rangeBetween(1 - window_months, 0)
    )
    practice_count = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return sketches.select("chemical", "month", practice_count.alias("practices"))


def estimate_cost_quantiles(
    prescriptions: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of row-level cost per item for each chemical and year."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        safe_divide("actual_cost", "items"), fractions, QUANTILE_ACCURACY
    )
    return (
        filter_coded_rows(prescriptions)
        .where((col("items") > 0) & col("actual_cost").isNotNull())
        .groupBy(extract_chemical_code().alias("chemical"), year("month").alias("year"))
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def frequent_presentations(
    prescriptions: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the drug codes that account for at least ``min_percent`` of an area's yearly items.

    The formulary bounds the number of codes per area, so exact counters are no larger than a
    heavy-hitter sketch would be, and ``estimated_items`` is exact.
    """
    area_total = F.sum("estimated_items").over(Window.partitionBy("pco_code", "year"))
    items, total_items = (
        col(c).cast("decimal(19, 0)") for c in ("estimated_items", "total_items")
    )
    return (
        filter_coded_rows(prescriptions)
        .where((col("items") > 0) & col("pco_code").isNotNull())
        .groupBy("pco_code", year("month").alias("year"), "bnf_code")
        .agg(F.sum("items").alias("estimated_items"))
        .withColumn("total_items", area_total)
        .where(items * 100 >= total_items * min_percent)
    )


def store_sample(
    prescriptions: DataFrame, path: str, fraction: float = 0.1, seed: int = 0
) -> Table:
    """Store a Bernoulli sample with an inverse-probability ``weight`` for each row."""
    table = get_sample_table(prescriptions.sparkSession, path)
    sample = filter_coded_rows(prescriptions).sample(fraction=fraction, seed=seed)
    table.replace_all(sample.withColumn("weight", lit(1 / fraction)).hint("rebalance"))
    return table


def get_sample_table(spark: SparkSession, path: str) -> Table:
    """Return the sample table at ``path``."""
    return Table(spark, path, SAMPLE_SCHEMA)


def estimate_series_from_sample(
    sample: DataFrame, key: str = "bnf_section_code"
) -> DataFrame:
    """Return Horvitz-Thompson estimates of monthly items per ``key``, with standard errors."""
    weight, items = col("weight"), col("items")
    return sample.groupBy(key, "month").agg(
        count("*").alias("sampled_rows"),
        F.round(sum_or_zero(weight * items)).cast("long").alias("estimated_items"),
        sqrt(sum_or_zero(weight * (weight - 1) * items * items)).alias(
            "standard_error"
        ),
    )
