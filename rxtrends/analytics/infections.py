"""Compare prescribing of Strep A antibiotics with notified infection counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from rxtrends.functions.bnf import (
    STREP_A_CHEMICALS,
    extract_chemical_code,
    is_antibacterial,
)
from rxtrends.functions.months import BASELINE_YEARS, in_years
from rxtrends.functions.numbers import per_1000, share, sum_or_zero


def items_per_case(
    rows: DataFrame,
    cases: DataFrame,
    residents: DataFrame,
    baseline: range = BASELINE_YEARS,
) -> DataFrame:
    """Compare monthly Strep A antibiotic items with notified ``cases`` for each area.

    Notification rates vary by area, so items per case is not comparable across areas.
    ``against_usual`` normalises it by the area's own items per case in the baseline years; a value
    of 1 means prescribing changed in proportion to cases. Returns one row per area and month with
    antibacterial prescribing. A metric is null if the case count or annual population it depends
    on is missing.
    """
    area_window = Window.partitionBy("pco_code")
    in_baseline = in_years(baseline) & col("cases").isNotNull()
    baseline_ratio = share(
        *(
            F.sum(when(in_baseline, col(name))).over(area_window)
            for name in ("items", "cases")
        )
    )
    return (
        rows.where(is_antibacterial() & col("pco_code").isNotNull())
        .groupBy("pco_code", "month")
        .agg(
            sum_or_zero(
                "items", where=extract_chemical_code().isin(*STREP_A_CHEMICALS)
            ).alias("items")
        )
        .withColumn("year", year("month"))
        .join(cases, ["pco_code", "month"], "left")
        .join(residents, ["pco_code", "year"], "left")
        .select(
            "pco_code",
            "month",
            "items",
            "cases",
            per_1000("items", "residents").alias("items_per_1000"),
            per_1000("cases", "residents").alias("cases_per_1000"),
            share(share("items", "cases"), baseline_ratio).alias("against_usual"),
        )
    )
