"""Adoption of newly launched drugs across practices."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    trim,
    when,
)

from rxtrends.functions.bnf import extract_chemical_code, is_valid_code
from rxtrends.functions.months import month_at, month_index
from rxtrends.functions.numbers import safe_divide
from rxtrends.functions.text import ascii_upper
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.session import broadcast_if_small, checkpointed

Level = Literal["chemical", "presentation"]


def _get_first_adoptions(prescribing_df: DataFrame, level: Level) -> DataFrame:
    """Return the month each practice ``adopted`` each drug, and its ``first`` and ``last`` active month.

    All three are month indices. ``reports`` counts the months in which the practice prescribed the
    drug. Codes are trimmed and uppercased, and ``drug`` is null for any that are still invalid.
    """
    practice_window = Window.partitionBy("practice_code")
    code = ascii_upper(trim("bnf_code"))
    drug = extract_chemical_code(code) if level == "chemical" else code
    return (
        filter_coded_rows(prescribing_df)
        .where(col("items") > 0)
        .groupBy("practice_code", when(is_valid_code(code), drug).alias("drug"))
        .agg(collect_set(month_index()).alias("months"))
        .select(
            "practice_code",
            "drug",
            size("months").alias("reports"),
            array_min("months").alias("adopted"),
            F.min(array_min("months")).over(practice_window).alias("first"),
            F.max(array_max("months")).over(practice_window).alias("last"),
        )
    )


def _count_open_practices(adoptions_df: DataFrame) -> DataFrame:
    """Count open practices per month ``index``. A practice is open from its first to its last month."""
    return (
        adoptions_df.groupBy("first", "last")
        .agg(count_distinct("practice_code").alias("practices"))
        .withColumn("index", explode(sequence("first", "last")))
        .groupBy("index")
        .agg(F.sum("practices").alias("open_practices"))
    )


def _detect_launches(
    adoptions_df: DataFrame, months_df: DataFrame, washout_months: int, alpha: float
) -> DataFrame:
    """Return ``(drug, launch)`` for drugs whose earlier absence is statistically significant.

    Under the null hypothesis that a drug was always available, its reports are distributed over the
    months in proportion to the open practices. The p-value is the probability that all of them fall
    in or after the month in which it was first observed.
    """
    global_window = Window.partitionBy(lit(0))
    remaining_practice_months = F.sum("open_practices").over(
        global_window.orderBy(desc("index"))
    )
    months_df = months_df.select(
        col("index").alias("launch"),
        (col("index") - F.min("index").over(global_window)).alias("months_before"),
        (remaining_practice_months / F.sum("open_practices").over(global_window)).alias(
            "later_share"
        ),
    )
    return (
        adoptions_df.groupBy("drug")
        .agg(F.min("adopted").alias("launch"), F.sum("reports").alias("reports"))
        .join(months_df, "launch")
        .where(col("months_before") >= washout_months)
        .where(F.pow("later_share", "reports") < alpha)
        .select("drug", "launch")
    )


def drug_uptake(
    prescribing_df: DataFrame,
    level: Level = "chemical",
    washout_months: int = 12,
    alpha: float = 1e-6,
) -> DataFrame:
    """Compute the adoption curve of each drug launched after the first ``washout_months``.

    A drug is a chemical or a presentation, and the first column is named after that ``level``. It
    counts as launched if the probability of an equally common drug going unobserved for so long is
    below ``alpha``. This distinguishes new drugs from rare ones.

    Returns one row per drug and month with new adopters. ``adopters`` counts the open practices that
    have prescribed the drug by then. It is a running sum of adoptions minus closures, which avoids
    cross joining practices with drugs or months.
    """
    adoptions_df = checkpointed(_get_first_adoptions(prescribing_df, level))
    months_df = checkpointed(_count_open_practices(adoptions_df))
    events = posexplode(array("adopted", col("last") + 1)).alias("is_closure", "index")
    cumulative_window = Window.partitionBy("drug").orderBy("index")
    new_adopters = col("new_adopters")
    closures = col("closed")
    return (
        adoptions_df.join(
            broadcast_if_small(
                _detect_launches(adoptions_df, months_df, washout_months, alpha)
            ),
            "drug",
        )
        .select("drug", "launch", events)
        .groupBy("drug", "launch", "index")
        .agg(
            count_if(col("is_closure") == 0).alias("new_adopters"),
            F.sum("is_closure").alias("closed"),
        )
        .withColumn("adopters", F.sum(new_adopters - closures).over(cumulative_window))
        .where(new_adopters > 0)
        .join(months_df, "index")
        .select(
            col("drug").alias(level),
            month_at("index").alias("month"),
            (col("index") - col("launch")).alias("months_since_launch"),
            new_adopters,
            "adopters",
            "open_practices",
            safe_divide("adopters", "open_practices").alias("adoption_share"),
        )
    )
