"""Prescribing by local area, and the history of practice moves between areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, when

from rxtrends.functions.numbers import per_1000, sum_or_zero
from rxtrends.operators.cohorts import (
    STANDARD_COHORTS,
    Cohort,
    build_pushdown_filter,
    tag_cohorts,
)
from rxtrends.operators.history import build_value_history
from rxtrends.operators.rollup import with_hierarchy
from rxtrends.session import broadcast_if_small


def area_series(
    prescriptions: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Return monthly items by cohort and area, with the rate per 1,000 of the area's total items.

    Drugs outside every cohort are needed only for the area total, so they are aggregated together.
    """
    items_sum = sum_or_zero("items").alias("items")
    cohort_filter = build_pushdown_filter(cohorts)
    drug_cols = [
        when(cohort_filter, col(name)).alias(name) for name in ("bnf_code", "bnf_name")
    ]
    drug_totals = (
        prescriptions.groupBy("pco_code", "month", *drug_cols)
        .agg(items_sum)
        .withColumn(
            "area_items", F.sum("items").over(Window.partitionBy("pco_code", "month"))
        )
    )
    rate = when(col("area_items") > 0, per_1000("items", "area_items"))
    return (
        tag_cohorts(with_hierarchy(drug_totals), cohorts)
        .groupBy("cohort", "pco_code", "month")
        .agg(items_sum, F.max("area_items").alias("area_items"))
        .withColumn("per_1000_items", rate)
    )


def area_history(prescriptions: DataFrame) -> DataFrame:
    """Build each practice's history of area assignments.

    Returns ``(practice_code, valid_from, valid_to, pco_code, previous_pco_code)``.
    """
    window = Window.partitionBy("practice_code").orderBy("valid_from")
    history = build_value_history(prescriptions, "practice_code", "pco_code")
    return history.withColumn("previous_pco_code", lag("pco_code").over(window))


def assign_current_areas(prescriptions: DataFrame) -> DataFrame:
    """Assign all of each practice's rows to its latest known area.

    This prevents a move from appearing as a decrease in one area and an increase in another.
    ``pco_code`` stays null only for practices that have no recorded area.
    """
    current_areas = (
        area_history(prescriptions)
        .where(col("valid_to").isNull())
        .select("practice_code", col("pco_code").alias("current_area"))
    )
    return (
        prescriptions.join(broadcast_if_small(current_areas), "practice_code", "left")
        .withColumn("pco_code", coalesce("current_area", "pco_code"))
        .select(prescriptions.columns)
    )
