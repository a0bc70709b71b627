"""Build slowly changing dimension (SCD Type 2) history from monthly rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct


def most_frequent(value_col: str, count_col: str = "count") -> Column:
    """Aggregate to the ``value_col`` with the highest ``count_col``, taking the smallest on ties."""
    return F.min(struct(-col(count_col), value_col))[value_col]


def build_value_history(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``(key, valid_from, valid_to, value_col)`` for each interval with an unchanged value.

    Uses the most frequent value per key and month, ignoring null keys and values. A value is
    valid until the next one starts, so ``valid_to`` is null for the current record. The result
    is partitioned by ``key``.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    return (
        df.where(col(key).isNotNull() & col(value_col).isNotNull())
        .groupBy(key, col("month").alias("valid_from"), value_col)
        .count()
        .repartition(key)
        .groupBy(key, "valid_from")
        .agg(most_frequent(value_col).alias(value_col))
        .withColumn("is_new", ~col(value_col).eqNullSafe(lag(value_col).over(window)))
        .where("is_new")
        .select(
            key,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            value_col,
        )
    )
