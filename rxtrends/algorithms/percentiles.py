"""Exact percentiles of groups that are too large for one task.

Spark's ``percentile`` collects all of a group's values in one task. This module first builds a
histogram to find the bucket containing each target rank, then sorts only that bucket's values.
Oversized buckets are refined with a finer histogram before sorting.

In intermediate DataFrames, ``held`` is the number of values a row represents and ``below`` is the
number of smaller values in its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, log2, when

from rxtrends.session import broadcast_if_small

# Buckets per power of two. The coarsest have a relative width of 0.3%, and the finest span a few
# thousand representable doubles.
RESOLUTIONS = (2**8, 2**24, 2**40)
MAX_BUCKET_SIZE = 1_000_000

# Exceeds the magnitude of the smallest double's binary exponent, so every shifted log is positive.
_EXPONENT_SHIFT = 1100


def _bucket_id(value: Column, resolution: int) -> Column:
    """Return an integer bucket id that is non-decreasing in ``value``. Zero has its own bucket."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_SHIFT) * resolution)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _bucket_contains_rank(rank_col: str) -> Column:
    return col(rank_col).between(col("below"), col("below") + col("held") - 1)


def _find_target_buckets(
    values: DataFrame, keys: Sequence[str], percentiles: Sequence[int], resolution: int
) -> DataFrame:
    """Find the buckets containing the lower and upper rank for each group and percentile."""
    group_window = Window.partitionBy(*keys)
    return (
        values.groupBy(*keys, _bucket_id(col("value"), resolution).alias("bucket"))
        .agg(F.sum("held").alias("held"))
        .withColumn("count", F.sum("held").over(group_window))
        .withColumn(
            "below", F.sum("held").over(group_window.orderBy("bucket")) - col("held")
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn("lower_rank", expr("((count - 1) * percentile) div 100"))
        .withColumn("upper_rank", expr("((count - 1) * percentile + 99) div 100"))
        .where(
            _bucket_contains_rank("lower_rank") | _bucket_contains_rank("upper_rank")
        )
    )


def _refine_buckets(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    resolution: int,
    sub_bucket: Column,
) -> DataFrame:
    """Split ``buckets`` at ``resolution`` by ``sub_bucket``, keeping those with a target rank."""
    target_buckets = buckets.drop("held")
    bucket_window = Window.partitionBy(*keys, "percentile", "bucket").orderBy("part")
    return (
        values.withColumn("bucket", _bucket_id(col("value"), resolution))
        .join(target_buckets, [*keys, "bucket"])
        .groupBy(*target_buckets.columns, sub_bucket.alias("part"))
        .agg(F.sum("held").alias("held"))
        .repartition(*keys, "percentile")
        .withColumn(
            "below", col("below") + F.sum("held").over(bucket_window) - col("held")
        )
        .where(
            _bucket_contains_rank("lower_rank") | _bucket_contains_rank("upper_rank")
        )
        .drop("bucket")
        .withColumnRenamed("part", "bucket")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    weight: Column | int = 1,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    resolution: int = RESOLUTIONS[0],
) -> DataFrame:
    """Return ``(*keys, percentile, count, value)`` for each group and requested percentile.

    The sorted values are interpolated linearly at position ``(count - 1) * percentile / 100``. Each
    row represents ``weight`` equal values. Keys must not be null and values must be finite.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.

    ``resolution`` is a power of two that applies to the first histogram and does not affect the
    result. Lower it when there are many groups: histograms shrink, but more values must be sorted.
    """
    values = df.select(*keys, value.alias("value"), lit(weight).alias("held"))
    buckets = broadcast_if_small(
        _find_target_buckets(values, keys, percentiles, resolution)
    )
    finer_resolutions = [res for res in RESOLUTIONS[1:] if res > resolution]
    while (
        finer_resolutions and not buckets.where(col("held") > max_bucket_size).isEmpty()
    ):
        sub_bucket = _bucket_id(col("value"), finer_resolutions[0])
        buckets = broadcast_if_small(
            _refine_buckets(values, buckets, keys, resolution, sub_bucket)
        )
        resolution = finer_resolutions.pop(0)
    lower = F.max(when(_bucket_contains_rank("lower_rank"), col("bucket")))
    upper = F.max(when(_bucket_contains_rank("upper_rank"), col("bucket")))
    fraction = (col("count") - 1) * col("percentile") % 100 / 100
    return (
        _refine_buckets(values, buckets, keys, resolution, col("value"))
        .groupBy(*keys, "percentile", "count")
        .agg((lower + (upper - lower) * fraction).alias("value"))
    )
