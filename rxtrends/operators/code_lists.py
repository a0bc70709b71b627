"""User-defined cohorts specified as lists of included and excluded code prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, left, length, lit, sequence

from rxtrends.functions.text import ascii_upper
from rxtrends.operators.population import join_population
from rxtrends.operators.series import to_rate_series
from rxtrends.session import checkpointed


def match_code_lists(codes: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Match distinct ``codes`` to code lists, returning a ``(cohort, bnf_code)`` row per match.

    ``code_lists`` has ``(cohort, code_prefix, is_exclusion)`` rows. A code matches a list if it
    starts with an included prefix and no excluded prefix, ignoring ASCII case. Each code is
    exploded into all of its prefixes so that prefix matching becomes an equi-join.
    """
    prefixes = (
        codes.where(col("bnf_code") != "")
        .select(
            "bnf_code",
            ascii_upper("bnf_code").alias("folded"),
            sequence(lit(1), length("bnf_code")).alias("widths"),
        )
        .select("bnf_code", "folded", explode("widths").alias("width"))
        .select("bnf_code", left("folded", "width").alias("code_prefix"))
    )
    return (
        prefixes.join(
            code_lists.withColumn("code_prefix", ascii_upper("code_prefix")),
            "code_prefix",
        )
        .groupBy("cohort", "bnf_code")
        .agg(bool_or("is_exclusion").alias("excluded"))
        .where(~col("excluded"))
        .drop("excluded")
    )


def code_list_series(
    df: DataFrame, population: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """``(cohort, date, items, items_per_1000)`` for every list.

    The lists meet monthly totals per code, so their number and overlap never multiply raw rows.
    """
    items_sum = F.sum("items").alias("items")
    totals = checkpointed(df.groupBy("bnf_code", "month").agg(items_sum))
    cohort_codes = match_code_lists(totals.select("bnf_code").distinct(), code_lists)
    cohort_totals = (
        totals.join(cohort_codes, "bnf_code").groupBy("cohort", "month").agg(items_sum)
    )
    return to_rate_series(join_population(cohort_totals, population), "cohort")
