"""Tests for the values and shuffle behaviour of practice-level BNF section share percentiles."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rxtrends.analytics import practices
from rxtrends.session import checkpointed
from tests.support import (
    make_prescribing_df,
    month,
    get_physical_plan,
    raw_row,
    collect_sorted_tuples,
)


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames that the analysis checkpoints, in order."""
    captured_dfs = []

    def record_checkpoint(df):
        captured_dfs.append(df)
        return checkpointed(df)

    monkeypatch.setattr(practices, "checkpointed", record_checkpoint)
    return captured_dfs


def test_percentiles_handle_ties_duplicates_nulls_and_corrections(spark):
    # The invalid rows are synthetic.
    records_by_practice = {
        "copies": [("0501", 1), ("0501", 1), ("0101", 2)],
        "tied": [("0501", 3), ("0101", 3), (None, 100)],
        "corrected": [("0501", 3), ("0101", -1)],
        "null items": [("0501", 5), ("", None)],
        "zero total": [("0501", 1), ("0909", -1)],
        "Y998": [("0808", 1)],
        None: [("0707", 1)],
    }
    rows = [
        raw_row(year_month, practice_code=practice, bnf_code=code, items=items)
        for year_month in ("2019-01", None)
        for practice, records in records_by_practice.items()
        for code, items in records
    ]
    expected = {"": [0, 0, 0], "0101": [-500, 250, 500], "0501": [500, 750, 1500]}
    assert collect_sorted_tuples(
        practices.share_percentiles(make_prescribing_df(spark, rows), [0, 50, 100])
    ) == [
        (month("2019-01"), section, percentile, 4, value)
        for section, values in expected.items()
        for percentile, value in zip([0, 50, 100], values, strict=True)
    ]


def test_no_shuffle_after_computing_shares(spark, steps):
    practices.share_percentiles(make_prescribing_df(spark, [raw_row()]))
    after_shares, _ = get_physical_plan(steps[0]).split("Window", 1)
    assert "Exchange" not in after_shares


def test_partitions_per_month_scale_with_practice_count(spark, steps, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(practices, "PRACTICES_PER_SLICE", 30)
    practice_counts = {"2019-01": 21, "2019-02": 1001}
    rows = [
        raw_row(year_month, practice_code=f"P{n}x", bnf_code=code, items=items)
        for year_month, practice_count in practice_counts.items()
        for n in range(practice_count)
        for code, items in (("0101", n), ("0501", 1000 - n))
    ]
    medians_df = practices.share_percentiles(make_prescribing_df(session, rows), [50])
    expected = [(21, 10), (21, 990), (1001, 500), (1001, 500)]
    assert collect_sorted_tuples(medians_df, "practices", "per_1000_items") == expected
    partition_counts_df = (
        steps[0]
        .select("month", spark_partition_id())
        .distinct()
        .groupBy("month")
        .count()
    )
    (_, small_month_partitions), (_, large_month_partitions) = collect_sorted_tuples(
        partition_counts_df
    )
    assert small_month_partitions == 1 and large_month_partitions > 8
