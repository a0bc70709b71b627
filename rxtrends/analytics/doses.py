"""Antibacterial use by weight of active ingredient.

An item may be a three-day course for a child or a month's supply, so item counts can rise while
use stays flat. Weight is derived from the units dispensed and the strength in the description.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    regexp_extract,
    trunc,
)

from rxtrends.functions.bnf import extract_chemical_code, is_antibacterial
from rxtrends.functions.numbers import per_1000, safe_divide, share, sum_or_zero
from rxtrends.functions.text import ascii_lower
from rxtrends.operators.population import join_population

UNIT_TO_MILLIGRAMS = {"g": 1000.0, "mg": 1.0, "microgram": 0.001}

# Match a weight ("250mg") or a weight per volume ("125mg/5ml"). Any further slash indicates a
# combination or a weight per dose or gram, which gives no weight per unit and is not matched.
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_STRENGTH_PATTERN = rf"(?<![\w.,/])({_NUMBER_PATTERN}) ?({'|'.join(UNIT_TO_MILLIGRAMS)})s?(?:/({_NUMBER_PATTERN})? ?ml)?(?![\w/])"


def milligrams_per_unit(description: Column | str = "bnf_name") -> Column:
    """Parse the strength in mg per tablet, capsule or millilitre; null if none is given."""
    text = ascii_lower(description)
    amount, unit, volume = (
        regexp_extract(text, _STRENGTH_PATTERN, group) for group in (1, 2, 3)
    )
    mg_factors = map_from_arrays(
        lit(list(UNIT_TO_MILLIGRAMS)), lit(list(UNIT_TO_MILLIGRAMS.values()))
    )
    unit_count = coalesce(volume.try_cast("double"), lit(1.0))
    return safe_divide(amount.try_cast("double") * mg_factors[unit], unit_count)


def ingredient_use(prescriptions: DataFrame, population: DataFrame) -> DataFrame:
    """Return yearly ``grams`` per antibacterial chemical, with rates per item and per 1,000 people.

    Rows with null items or quantity are excluded. ``weighed_items`` counts the items whose
    description gives a strength; the weight is not extrapolated to the remaining items.
    """
    drug_totals = (
        prescriptions.where(
            is_antibacterial() & isnotnull("items") & isnotnull("quantity")
        )
        .groupBy("bnf_code", "bnf_name", trunc("month", "year").alias("month"))
        .agg(
            F.sum("items").alias("items"),
            F.sum("quantity").cast("double").alias("units"),
        )
        .withColumn("grams", col("units") * milligrams_per_unit() / 1000)
    )
    return (
        join_population(drug_totals, population)
        .groupBy(extract_chemical_code().alias("chemical"), "year", "population")
        .agg(
            sum_or_zero("items").alias("items"),
            sum_or_zero("items", where=isnotnull("grams")).alias("weighed_items"),
            F.sum("grams").alias("grams"),
        )
        .withColumn("grams_per_item", share("grams", "weighed_items"))
        .withColumn("grams_per_1000", per_1000("grams"))
        .drop("population")
    )
