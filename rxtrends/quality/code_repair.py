"""Measure how much the series undercount because of missing or malformed drug codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    trim,
    when,
)

from rxtrends.functions.bnf import is_valid_code
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.functions.text import ascii_upper
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.history import most_frequent
from rxtrends.operators.series import items_by_cohort
from rxtrends.session import checkpointed


def with_repaired_code(drugs_df: DataFrame) -> DataFrame:
    """Add ``repaired_code`` to a DataFrame with ``bnf_code``, ``bnf_name`` and ``uses`` columns.

    Codes are trimmed and uppercased. A missing or truncated code is then replaced with the most
    frequent valid code for the same ``bnf_name``, if that code starts with the normalized value.
    """
    normalized_df = drugs_df.withColumn(
        "tidy_code", ascii_upper(trim(coalesce("bnf_code", lit(""))))
    )
    modal_codes_df = (
        normalized_df.where(is_valid_code("tidy_code") & (trim("bnf_name") != ""))
        .groupBy("bnf_name", "tidy_code")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("bnf_name")
        .agg(most_frequent("tidy_code", "uses").alias("usual_code"))
    )
    code = col("tidy_code")
    modal_code = col("usual_code")
    repaired_code = when(
        ~is_valid_code(code) & modal_code.startswith(code), modal_code
    ).otherwise(code)
    return normalized_df.join(modal_codes_df, "bnf_name", "left").select(
        *drugs_df.columns, repaired_code.alias("repaired_code")
    )


def compute_repair_impact(
    df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Compare each cohort's monthly items under the original and repaired codes.

    Codes are repaired after aggregating by month and drug, to avoid joining the raw rows.
    """
    drugs_df = checkpointed(
        df.groupBy("month", "bnf_code", "bnf_name").agg(
            count("*").alias("uses"), F.sum("items").alias("items")
        )
    )
    code_versions = posexplode(array("bnf_code", "repaired_code")).alias(
        "version", "bnf_code"
    )
    exploded_df = with_repaired_code(drugs_df).select(
        "month", "bnf_name", "items", code_versions
    )
    return (
        items_by_cohort(exploded_df, cohorts, by=("month", "version"))
        .groupBy("cohort", "month")
        .agg(
            sum_or_zero("items", where=col("version") == 0).alias("items"),
            sum_or_zero("items", where=col("version") == 1).alias("repaired_items"),
        )
        .withColumn("missed_items", col("repaired_items") - col("items"))
    )
