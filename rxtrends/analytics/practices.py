"""Analyse prescribing variation across practices.

The number of practices scales with data volume, so these queries avoid processing all practices
for a month or year in a single task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    covar_samp,
    floor,
    lag,
    lit,
    map_from_entries,
    map_zip_with,
    month,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    var_samp,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from rxtrends.algorithms.neighbours import nearest_neighbours
from rxtrends.algorithms.percentiles import exact_percentiles
from rxtrends.functions.bnf import extract_chemical_code, is_antibacterial
from rxtrends.functions.months import BASELINE_YEARS, in_years
from rxtrends.functions.numbers import per_1000, share, sum_or_zero
from rxtrends.operators.seasonal import REPORT_YEARS, pivot_month_by_year
from rxtrends.operators.totals import monthly_antibacterial_totals, filter_coded_rows
from rxtrends.session import checkpointed

DECILES = tuple(range(10, 100, 10))

# Small relative to a task, but large enough for shares to pre-aggregate well into buckets.
PRACTICES_PER_SLICE = 1000
# Gives buckets a relative width of 2%. Much finer buckets would hold about one practice each.
SHARE_RESOLUTION = 2**5


def _sum_items_by_section(rows: DataFrame) -> DataFrame:
    keys = ("practice_code", "month", "bnf_section_code")
    return (
        filter_coded_rows(rows).groupBy(*keys).agg(sum_or_zero("items").alias("items"))
    )


def antibacterial_matrices(
    rows: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot each practice's antibacterial items into a month-by-year matrix."""
    return pivot_month_by_year(
        rows.where(is_antibacterial()), "practice_code", "items", years
    )


def _repartition_by_month_slice(totals: DataFrame, rows: DataFrame) -> DataFrame:
    """Repartition the ``totals`` of ``rows`` by month and ``slice``, a salt hashed from the practice.

    Each task gets many practices for a few months, which makes partial aggregation effective
    before a shuffle. The slice count scales with each month's practice count to bound slice size.
    """
    num_slices = floor(approx_count_distinct("practice_code") / PRACTICES_PER_SLICE) + 1
    # Use an integer join key; otherwise Spark reserves a full memory page for the broadcast table.
    month_key = unix_date("month")
    slice_counts = rows.groupBy(month_key.alias("first_day")).agg(
        num_slices.alias("slices")
    )
    return (
        totals.join(broadcast(slice_counts), month_key == col("first_day"))
        .select(
            *totals.columns, pmod(xxhash64("practice_code"), "slices").alias("slice")
        )
        .repartition("month", "slice")
    )


def _count_practices_by_share(rows: DataFrame) -> DataFrame:
    """Return shares per 1,000 items (``value``) and weights (``practices``) by month and section.

    Only practices with a positive monthly total are included. Those with rows for the section keep
    one row each, because duplicate values are too rare to justify a shuffle. The rest are
    represented by a single zero-valued row whose weight is computed by subtraction.
    """
    keys = ("month", "bnf_section_code")
    practice_window = Window.partitionBy("practice_code", "month", "slice")
    # Flag one row per practice and month, so counting flags gives the distinct practice count.
    is_first_section = col("bnf_section_code") == F.min("bnf_section_code").over(
        practice_window
    )
    shares = checkpointed(
        _repartition_by_month_slice(_sum_items_by_section(rows), rows)
        .withColumns(
            {
                "all_items": F.sum("items").over(practice_window),
                "marked": is_first_section,
            }
        )
        .where(col("all_items") > 0)
        .select(*keys, per_1000("items", "all_items").alias("value"), "marked")
    )
    practice_count = F.sum(count_if("marked")).over(Window.partitionBy("month"))
    zero_shares = shares.groupBy(*keys).agg(
        lit(0.0).alias("value"), (practice_count - F.count("*")).alias("practices")
    )
    observed_shares = shares.select(*keys, "value", lit(1).alias("practices"))
    return observed_shares.unionByName(checkpointed(zero_shares))


def share_percentiles(rows: DataFrame, percents: Sequence[int] = DECILES) -> DataFrame:
    """Compute exact monthly percentiles across practices of each section's share per 1,000 items."""
    keys = ["month", "bnf_section_code"]
    value = col("value")
    weight = col("practices")
    percentiles = exact_percentiles(
        _count_practices_by_share(rows),
        keys,
        value,
        percents,
        weight,
        resolution=SHARE_RESOLUTION,
    )
    return percentiles.withColumnsRenamed(
        {"count": "practices", "value": "per_1000_items"}
    )


def _pair_with_prior_year(rows: DataFrame) -> DataFrame:
    """Pair each practice's monthly section-to-items map (``now``) with last year's (``prior``).

    Uses a window instead of a self-join so the input is scanned only once.
    """
    items_by_section = map_from_entries(
        collect_list(struct("bnf_section_code", "items"))
    )
    calendar_month_window = Window.partitionBy("practice_code", month("month")).orderBy(
        "month"
    )
    return (
        _sum_items_by_section(rows)
        .repartition("practice_code")
        .groupBy("practice_code", "month")
        .agg(items_by_section.alias("now"))
        .withColumn("earlier", lag(struct("month", "now")).over(calendar_month_window))
        .where(add_months("earlier.month", 12) == col("month"))
        .select("month", "now", col("earlier.now").alias("prior"))
    )


def like_for_like_growth(rows: DataFrame) -> DataFrame:
    """Compute year-over-year growth by section for practices that report in both months."""

    def pair_counts(_section: Column, current: Column, prior: Column) -> Column:
        return struct(
            zeroifnull(current).alias("now"), zeroifnull(prior).alias("prior")
        )

    sections = posexplode(map_zip_with("now", "prior", pair_counts))
    # Each practice in the panel has exactly one section at position 0, so it is counted once.
    panel_size = F.sum(count_if(col("place") == 0)).over(Window.partitionBy("month"))
    return (
        _pair_with_prior_year(rows)
        .select("month", sections.alias("place", "bnf_section_code", "sums"))
        .groupBy("month", "bnf_section_code")
        .agg(
            panel_size.alias("panel_practices"),
            F.sum("sums.now").alias("items"),
            F.sum("sums.prior").alias("prior_items"),
            share(F.sum("sums.now"), F.sum("sums.prior")).alias("growth_ratio"),
            count_if(col("sums.now") > col("sums.prior")).alias("practices_up"),
        )
    )


def surge_breadth(rows: DataFrame, baseline: range = BASELINE_YEARS) -> DataFrame:
    """Measure how widespread each month's excess antibacterial prescribing is across practices.

    Each practice is compared with its baseline mean for the same calendar month; practices without
    one are excluded. ``item_ratio`` is total items divided by the sum of those means. Its
    ``standard_error`` is that of a ratio estimator, and is large if few practices drive the excess.
    """
    items, expected = col("items"), col("usual")
    calendar_month_window = Window.partitionBy("practice_code", month("month"))
    item_ratio = share(F.sum(items), F.sum(expected))
    # Expand Var(items - item_ratio * expected) so it can be computed in a single pass.
    residual_variance = (
        var_samp(items)
        - 2 * item_ratio * covar_samp(items, expected)
        + item_ratio * item_ratio * var_samp(expected)
    )
    standard_error = share(
        sqrt(F.count("*") * F.abs(residual_variance)), F.sum(expected)
    )
    return (
        monthly_antibacterial_totals(rows)
        .withColumn(
            "usual", avg(when(in_years(baseline), items)).over(calendar_month_window)
        )
        .where((year("month") > baseline[-1]) & expected.isNotNull())
        .groupBy("month")
        .agg(
            F.count("*").alias("practices"),
            count_if(items > expected).alias("practices_above"),
            F.sum(items).alias("items"),
            F.sum(expected).alias("expected_items"),
            item_ratio.alias("item_ratio"),
            standard_error.alias("standard_error"),
        )
    )


def _build_chemical_vectors(rows: DataFrame, min_items: int) -> DataFrame:
    """Build an L2-normalised sparse vector of positive item counts by chemical for each practice."""
    total_items = F.sum("items").alias("items")
    return (
        filter_coded_rows(rows)
        .where(col("items") > 0)
        .groupBy("practice_code", xxhash64(extract_chemical_code()).alias("feature"))
        .agg(total_items)
        .repartition("practice_code")
        .groupBy("practice_code")
        .agg(
            total_items,
            sqrt(F.sum(F.pow("items", 2))).alias("length"),
            sort_array(collect_list(struct("feature", "items"))).alias("entries"),
        )
        .where(col("items") >= min_items)
        .select(
            col("practice_code").alias("id"),
            col("entries.feature").alias("features"),
            transform("entries.items", lambda count: count / col("length")).alias(
                "weights"
            ),
        )
    )


def similar_practices(
    rows: DataFrame, num_peers: int = 5, min_items: int = 100
) -> DataFrame:
    """Find each practice's ``num_peers`` nearest peers by cosine similarity of items per chemical.

    Uses only positive item counts and practices with at least ``min_items`` such items. The search
    is approximate (see :mod:`rxtrends.algorithms.neighbours`); the similarities are exact.
    """
    neighbours = nearest_neighbours(_build_chemical_vectors(rows, min_items), num_peers)
    return neighbours.withColumnsRenamed(
        {"id": "practice_code", "neighbour": "peer_code"}
    )
