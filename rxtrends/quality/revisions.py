"""Change detection between consecutive issues of a monthly extract."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from rxtrends import schemas
from rxtrends.functions.months import in_months
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.operators.rollup import exclude_practices
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.session import create_local_dataframe


def _build_comparison_pairs(issues_df: DataFrame) -> list[tuple]:
    """Return ``(month, issue_no, reissue_no)`` tuples for each reissue and its predecessor."""
    reissues_df = (
        issues_df.where(col("issue_no") > 1)
        .groupBy("month")
        .agg(collect_set("issue_no"))
    )
    return [
        (month, issue_no, reissue_no)
        for month, reissue_numbers in reissues_df.collect()
        for previous_no, reissue_no in pairwise([1, *sorted(reissue_numbers)])
        for issue_no in (previous_no, reissue_no)
    ]


def compute_revision_impact(issues_df: DataFrame) -> DataFrame:
    """Return the drug codes each reissue added, removed or changed relative to the previous issue.

    ``issues_df`` contains raw rows with an ``issue_no``. Only rows of reissued months are read.
    """
    comparisons = _build_comparison_pairs(issues_df)
    comparisons_df = create_local_dataframe(
        issues_df.sparkSession, comparisons, "month date, issue_no int, newer int"
    )
    sums = struct(
        sum_or_zero("items").alias("items"),
        sum_or_zero("actual_cost").cast(schemas.AMOUNT_TOTAL).alias("actual_cost"),
    )
    is_new = col("issue_no") == col("newer")
    old_sums = col("old")
    new_sums = col("new")
    change_type = (
        when(old_sums.isNull(), "added")
        .when(new_sums.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        filter_coded_rows(exclude_practices(issues_df))
        .where(in_months({month for month, *_ in comparisons}))
        .groupBy("month", "issue_no", "bnf_code")
        .agg(sums.alias("sums"))
        .join(comparisons_df, ["month", "issue_no"])
        .groupBy("month", col("newer").alias("issue_no"), "bnf_code")
        .agg(
            F.max(when(~is_new, col("sums"))).alias("old"),
            F.max(when(is_new, col("sums"))).alias("new"),
        )
        .where(~old_sums.eqNullSafe(new_sums))
        .select(
            "month",
            "issue_no",
            "bnf_code",
            change_type.alias("change"),
            *(
                col(f"{version}.{measure}").alias(f"{version}_{measure}")
                for measure in ("items", "actual_cost")
                for version in ("old", "new")
            ),
        )
    )
