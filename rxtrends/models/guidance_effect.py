"""Estimate the extra prescribing caused by the temporary Strep A guidance of winter 2022/23.

The guidance covered three chemicals. An area's other antibacterials serve as controls: they share
the same seasonality, infection waves, and practice openings and closures. The model assumes that
without the guidance the treated chemicals would have kept their baseline winter ratio to the
controls. The effect is the change in that ratio, a difference-in-differences on the log scale.

Confidence intervals are quasi-binomial. Items are clustered, so counts are overdispersed; the
dispersion is estimated from each area's baseline quarters.

The estimate is confounded by anything else that raised only these chemicals that winter, such as
Strep A itself. It is biased downwards if other antibacterials were prescribed as substitutes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exp,
    floor,
    get,
    greatest,
    grouping,
    isnotnull,
    lit,
    pmod,
    size,
    sqrt,
    when,
    zeroifnull,
)

from rxtrends.functions.bnf import (
    STREP_A_CHEMICALS,
    extract_chemical_code,
    code_at_level,
    is_antibacterial,
)
from rxtrends.functions.months import month_index, month_number
from rxtrends.functions.numbers import per_1000, share, sum_or_zero

# The first of the three months in which the guidance applied.
GUIDANCE_START = date(2022, 12, 1)

# First and last months of the period excluded as unrepresentative of normal prescribing.
PANDEMIC = (date(2020, 3, 1), date(2022, 2, 1))

# Student's t critical values for a two-sided 95% interval, for 1 to 20 degrees of freedom.
T_95 = (
    *(12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262, 2.228),
    *(2.201, 2.179, 2.160, 2.145, 2.131, 2.120, 2.110, 2.101, 2.093, 2.086),
)
# Series coefficients in powers of 1 / dof for higher degrees of freedom, accurate to five decimals.
T_95_SERIES = (1.959964, 2.372272, 2.822499, 2.555850, 1.589534)

# Added to counts to avoid division by zero in small areas.
_CONTINUITY_CORRECTION = 0.5

_UNIT_KEYS = ("scope", "pco_code")
_COUNT_COLUMNS = ("treated", "controls", "usual_treated", "usual_controls")


def _aggregate_quarterly_items(df: DataFrame, start: date) -> DataFrame:
    """Sum ``treated`` and ``controls`` items per quarter, by area and nationally.

    Quarters are indexed from ``start``. Rows without an area count only towards national totals.
    """
    quarter = floor((month_index() - month_number(start)) / 3).alias("quarter")
    is_treated = col("is_treated")
    return (
        df.where(is_antibacterial() & ~col("month").between(*PANDEMIC))
        .groupBy("pco_code", quarter, code_at_level("chemical").alias("chemical"))
        .agg(sum_or_zero("items").alias("items"))
        .withColumn(
            "is_treated", extract_chemical_code("chemical").isin(*STREP_A_CHEMICALS)
        )
        .groupingSets([["quarter", "pco_code"], ["quarter"]], "quarter", "pco_code")
        .agg(
            when(grouping("pco_code") == 1, "national")
            .otherwise("area")
            .alias("scope"),
            greatest(sum_or_zero("items", where=is_treated), lit(0)).alias("treated"),
            greatest(sum_or_zero("items", where=~is_treated), lit(0)).alias("controls"),
        )
        .where((col("scope") == "national") | col("pco_code").isNotNull())
    )


def _compare_with_baseline(quarterly_totals: DataFrame) -> DataFrame:
    """Return each unit's quarter 0 counts, same-season baseline counts and ``dispersion``.

    Dispersion is Pearson's chi-squared per degree of freedom, comparing each baseline quarter with
    its season's share of treated items. It is floored at 1, the value for independent items.
    """
    treated = col("treated")
    controls = col("controls")
    quarter = col("quarter")
    season = pmod(quarter, lit(4))
    season_window = Window.partitionBy(*_UNIT_KEYS, season)
    baseline_counts = {
        f"usual_{name}": F.sum(when(quarter != 0, col(name))).over(season_window)
        for name in ("treated", "controls")
    }
    baseline_share = share(
        "usual_treated", col("usual_treated") + col("usual_controls")
    )
    expected = (treated + controls) * baseline_share
    chi_squared_term = when(
        quarter != 0,
        share(F.pow(treated - expected, 2), expected * (1 - baseline_share)),
    )
    dof = F.count("misfit") - size(collect_set(when(isnotnull("misfit"), season)))
    return (
        quarterly_totals.withColumns(baseline_counts)
        .withColumn("misfit", chi_squared_term)
        .groupBy(*_UNIT_KEYS)
        .agg(
            *(
                F.max(when(quarter == 0, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            dof.cast("int").alias("freedom"),
            greatest(share(F.sum("misfit"), dof), lit(1.0)).alias("dispersion"),
        )
        .where(treated.isNotNull())
    )


def t_95(dof: Column) -> Column:
    """Return the two-sided 95% Student's t critical value, or null for zero degrees of freedom."""
    series = sum(
        coefficient * F.pow(dof, -power)
        for power, coefficient in enumerate(T_95_SERIES)
    )
    return when(dof > len(T_95), series).otherwise(get(lit(list(T_95)), dof - 1))


def _error_factor() -> Column:
    """Return the multiplicative 95% margin of error for the effect ratio."""
    effective_counts = (
        zeroifnull(share(name, "dispersion")) for name in _COUNT_COLUMNS
    )
    variance = sum(1 / (count + _CONTINUITY_CORRECTION) for count in effective_counts)
    return exp(t_95(col("freedom")) * sqrt(variance))


def estimate_guidance_effect(
    df: DataFrame, population: DataFrame, start: date = GUIDANCE_START
) -> DataFrame:
    """Compare observed and expected Strep A chemical items for the three months from ``start``.

    Returns one row per area that prescribed antibacterials then, and one with ``scope`` national.
    ``extra_items`` and ``effect_ratio`` have 95% confidence intervals, which require two baseline
    quarters in at least one season. ``extra_per_1000`` uses the national population, so it is an
    area's contribution to the national rate. Pass a different ``start`` for a placebo test.
    """
    observed = col("treated")
    expected = col("expected_items")
    error_factor = col("factor")
    effect_ratio = (observed + _CONTINUITY_CORRECTION) / (
        expected + _CONTINUITY_CORRECTION
    )
    national_population = (
        population.where(col("year") == start.year).agg(F.max("population")).scalar()
    )
    return (
        _compare_with_baseline(_aggregate_quarterly_items(df, start))
        .withColumn(
            "expected_items", col("controls") * share("usual_treated", "usual_controls")
        )
        .withColumn("factor", _error_factor())
        .select(
            *_UNIT_KEYS,
            observed.alias("observed_items"),
            col("controls").alias("control_items"),
            expected,
            (observed - expected).alias("extra_items"),
            (observed - expected * error_factor).alias("extra_items_low"),
            (observed - expected / error_factor).alias("extra_items_high"),
            effect_ratio.alias("effect_ratio"),
            (effect_ratio / error_factor).alias("effect_ratio_low"),
            (effect_ratio * error_factor).alias("effect_ratio_high"),
            per_1000(observed - expected, national_population).alias("extra_per_1000"),
        )
    )
