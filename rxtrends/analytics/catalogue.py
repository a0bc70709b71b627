"""Change history and lineage of drug codes and their descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, length, trim

from rxtrends.algorithms.components import connected_components
from rxtrends.functions.bnf import is_liquid
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.functions.text import ascii_upper
from rxtrends.operators.history import build_value_history
from rxtrends.session import broadcast_if_small, checkpointed

# Length of an appliance code, the shortest code that identifies a single product.
MIN_PRODUCT_CODE_LENGTH = 11


def description_history(prescriptions: DataFrame) -> DataFrame:
    """Return each code's description history, flagging changes to its liquid classification.

    These changes move the code into or out of the liquid cohorts, causing a break in their series.
    """
    liquid = col("liquid")
    previous_liquid = lag(liquid).over(
        Window.partitionBy("bnf_code").orderBy("valid_from")
    )
    return (
        build_value_history(prescriptions, "bnf_code", "bnf_name")
        .withColumn("liquid", is_liquid())
        .withColumn("liquid_changed", liquid != coalesce(previous_liquid, liquid))
    )


def presentation_lineage(prescriptions: DataFrame) -> DataFrame:
    """Group codes that identify the same product across code and description changes.

    Codes are linked if they ever share a description, ignoring case and surrounding spaces, and a
    lineage is a connected component of that graph. Each code is linked only to the smallest code
    with the same description, which gives the same components as linking every pair.
    """
    items_sum = sum_or_zero("items").alias("items")
    code_name_totals = checkpointed(
        prescriptions.where(length(trim("bnf_code")) >= MIN_PRODUCT_CODE_LENGTH)
        .groupBy("bnf_code", "bnf_name")
        .agg(items_sum)
        .withColumns(
            {name: ascii_upper(trim(name)) for name in ("bnf_code", "bnf_name")}
        )
    )
    named_codes = code_name_totals.where(col("bnf_name") != "")
    min_codes = named_codes.groupBy("bnf_name").agg(F.min("bnf_code").alias("smallest"))
    edges = named_codes.join(broadcast_if_small(min_codes), "bnf_name").select(
        "bnf_code", "smallest"
    )
    roots = connected_components(edges)
    codes = (
        code_name_totals.groupBy("bnf_code")
        .agg(items_sum)
        .join(roots.withColumnRenamed("node", "bnf_code"), "bnf_code", "left")
        .withColumn("lineage_code", coalesce("root", "bnf_code"))
    )
    lineage_aggs = count("*").alias("lineage_size"), F.sum("items").alias(
        "lineage_items"
    )
    lineages = broadcast_if_small(codes.groupBy("lineage_code").agg(*lineage_aggs))
    return codes.join(lineages, "lineage_code").select("bnf_code", *lineages.columns)
