"""Upsert and diff operations for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct, when


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest.

    Both inputs must be unique on ``keys``, which are compared null-safely. Each is read once,
    which matters when ``updates`` is a micro-batch of a stateful stream.
    """
    updates_first = Window.partitionBy(*keys).orderBy(desc("_changed"))
    return (
        target.withColumn("_changed", lit(False))
        .unionByName(updates.withColumn("_changed", lit(True)))
        .withColumn("_place", row_number().over(updates_first))
        .where(col("_place") == 1)
        .drop("_changed", "_place")
    )


def diff_series(target: DataFrame, restated: DataFrame, in_scope: Column) -> DataFrame:
    """Label every row of either series as inserted, updated, deleted or unchanged.

    ``restated`` is a full snapshot of the dates matching ``in_scope``, so in-scope ``target`` rows
    missing from it are deleted. Output rows hold the post-merge values, which are null for deletes.
    """
    measures = struct("items", "items_per_1000")
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old["items"].eqNullSafe(new["items"]), "unchanged")
        .otherwise("updated")
    )
    return (
        target.select("cohort", "date", measures.alias("old"))
        .join(
            restated.select("cohort", "date", measures.alias("new")),
            ["cohort", "date"],
            "full",
        )
        .withColumn("new", when(in_scope, new).otherwise(old))
        .select("cohort", "date", action.alias("action"), "new.*")
    )
