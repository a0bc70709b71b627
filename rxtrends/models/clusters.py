"""K-means clustering of practices and chemicals by their item distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    map_from_entries,
    month,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from rxtrends.algorithms.clustering import k_means
from rxtrends.functions.months import BASELINE_YEARS, in_years
from rxtrends.operators.totals import chemical_totals, filter_coded_rows
from rxtrends.session import checkpointed


def _build_profiles(totals: DataFrame, key_col: str, category_col: str) -> DataFrame:
    """Aggregate each key's total ``items`` and a ``parts`` map from category to items."""
    return totals.groupBy(key_col).agg(
        F.sum("items").alias("items"),
        map_from_entries(collect_list(struct(category_col, "items"))).alias("parts"),
    )


def _cluster_by_shares(profiles: DataFrame, k: int) -> DataFrame:
    """Cluster profiles by category share. Assumes low cardinality, such as chapters or months."""
    profiles = checkpointed(profiles)
    categories = (
        profiles.select(explode("parts")).agg(sort_array(collect_set("key"))).first()[0]
    )
    shares = (
        zeroifnull(col("parts")[category]) / col("items") for category in categories
    )
    vector = array(*shares).cast("array<double>")
    return k_means(profiles.withColumn("vector", vector).drop("parts"), k)


def cluster_practices(df: DataFrame, k: int = 6, min_items: int = 500) -> DataFrame:
    """Cluster the practices with at least ``min_items`` by their mix of drug chapters."""
    totals = (
        filter_coded_rows(df)
        .where(col("items") > 0)
        .groupBy("practice_code", "bnf_chapter_code")
        .agg(F.sum("items").alias("items"))
    )
    profiles = _build_profiles(totals, "practice_code", "bnf_chapter_code")
    return _cluster_by_shares(profiles.where(col("items") >= min_items), k)


def cluster_seasonal_shapes(
    df: DataFrame, k: int = 5, years: range = BASELINE_YEARS
) -> DataFrame:
    """Cluster the chemicals prescribed all year round by each calendar month's share of items."""
    baseline_df = df.where(in_years(years) & (col("items") > 0))
    totals = chemical_totals(
        baseline_df.withColumn("month_num", month("month")), by=["month_num"]
    )
    profiles = _build_profiles(totals, "chemical", "month_num")
    return _cluster_by_shares(profiles.where(size("parts") == 12), k)
