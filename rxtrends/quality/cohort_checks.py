"""Quality checks for cohort nesting, code list overlap and the liquid filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    map_from_entries,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rxtrends.functions.bnf import LIQUID_PATTERN, SOLID_PATTERN, is_liquid
from rxtrends.functions.numbers import safe_divide, sum_or_zero
from rxtrends.functions.text import ascii_lower, ascii_upper, contains_pattern
from rxtrends.operators.code_lists import match_code_lists
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort
from rxtrends.operators.series import items_by_cohort
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.session import checkpointed, create_local_dataframe


def check_cohort_nesting(
    df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Check that a child cohort's items do not exceed its parent's, for each month of the parent.

    The check can only fail if the parent's other drugs have negative corrections.
    """
    hierarchy_df = create_local_dataframe(
        df.sparkSession,
        [(cohort.id, cohort.parent) for cohort in cohorts if cohort.parent],
        "child string, parent string",
    )
    map_entry = struct("cohort", zeroifnull("items"))
    return (
        items_by_cohort(df, cohorts)
        .groupBy("month")
        .agg(map_from_entries(collect_list(map_entry)).alias("items_of"))
        .select("*", explode("items_of").alias("parent", "parent_items"))
        .join(hierarchy_df, "parent")
        .withColumn("child_items", zeroifnull(try_element_at("items_of", "child")))
        .select("child", "parent", "month", "child_items", "parent_items")
        .withColumn("holds", col("child_items") <= col("parent_items"))
    )


def audit_liquid_filter(df: DataFrame) -> DataFrame:
    """Classify each description with the liquid filter and two less strict variants.

    One is case-insensitive; the other also accepts a single digit before ``ml``, as in ``/5ml``.
    """
    matches_liquid = contains_pattern("bnf_name", LIQUID_PATTERN)
    matches_solid = contains_pattern("bnf_name", SOLID_PATTERN)
    verdict = (
        when(matches_liquid & matches_solid, "vetoed")
        .when(matches_liquid, "liquid")
        .when(matches_solid, "solid")
    )
    return (
        df.where(col("bnf_name").isNotNull())
        .groupBy("bnf_name")
        .agg(sum_or_zero("items").alias("items"))
        .withColumns(
            {
                "verdict": verdict.otherwise("unmatched"),
                "liquid_ignoring_case": is_liquid(ascii_lower("bnf_name")),
                "liquid_with_short_ml": is_liquid(liquid=f"{LIQUID_PATTERN}|[0-9]ml"),
            }
        )
    )


def _aggregate_by_membership(df: DataFrame, code_lists_df: DataFrame) -> DataFrame:
    """Return ``(cohorts, codes, items)``, grouping codes by the exact set of lists they match."""
    items_sum = sum_or_zero("items").alias("items")
    code_totals_df = checkpointed(
        filter_coded_rows(df)
        .groupBy("bnf_code")
        .agg(items_sum)
        .groupBy(ascii_upper("bnf_code").alias("bnf_code"))
        .agg(items_sum)
    )
    return checkpointed(
        match_code_lists(code_totals_df, code_lists_df)
        .groupBy("bnf_code")
        .agg(sort_array(collect_list("cohort")).alias("cohorts"))
        .join(code_totals_df, "bnf_code")
        .groupBy("cohorts")
        .agg(count("*").alias("codes"), items_sum)
    )


def compute_code_list_overlap(df: DataFrame, code_lists_df: DataFrame) -> DataFrame:
    """Count the shared codes and items for each pair of overlapping code lists.

    Codes that belong to exactly the same lists are pre-aggregated, so a pair is generated once per
    distinct membership rather than once per code. Disjoint lists are never paired.
    """
    memberships_df = _aggregate_by_membership(df, code_lists_df)
    exploded_df = memberships_df.select(
        "*", posexplode("cohorts").alias("place", "cohort_a")
    )
    cohort_totals_df = exploded_df.groupBy("cohort_a").agg(
        F.sum("codes"), F.sum("items")
    )
    remaining_cohorts = F.slice("cohorts", col("place") + 2, size("cohorts"))
    union_size = col("codes_a") + col("codes_b") - col("shared_codes")
    return (
        exploded_df.select(
            "cohort_a", remaining_cohorts.alias("others"), "codes", "items"
        )
        .repartition("cohort_a")
        .withColumn("cohort_b", explode("others"))
        .groupBy("cohort_a", "cohort_b")
        .agg(F.sum("codes").alias("shared_codes"), F.sum("items").alias("shared_items"))
        .join(cohort_totals_df.toDF("cohort_a", "codes_a", "items_a"), "cohort_a")
        .join(cohort_totals_df.toDF("cohort_b", "codes_b", "items_b"), "cohort_b")
        .select(
            "cohort_a",
            "cohort_b",
            "shared_codes",
            "shared_items",
            "items_a",
            "items_b",
            safe_divide("shared_codes", union_size).alias("code_jaccard"),
        )
    )


def find_top_overlaps(
    df: DataFrame, code_lists_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` overlapping lists for each code list, ranked by Jaccard index.

    Ties are broken by ascending name. Each task keeps only its local top N before the window
    shuffle.
    """
    directed_pairs = [
        struct(col(cohort_col).alias("cohort"), col(other_col).alias("other_cohort"))
        for cohort_col, other_col in (
            ("cohort_a", "cohort_b"),
            ("cohort_b", "cohort_a"),
        )
    ]
    rank_window = Window.partitionBy("cohort").orderBy(
        desc("code_jaccard"), "other_cohort"
    )
    return (
        compute_code_list_overlap(df, code_lists_df)
        .select(
            inline(array(directed_pairs)),
            "shared_codes",
            "shared_items",
            "code_jaccard",
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
    )
