"""Check the monthly data quality profile of raw rows against manually calculated results."""

from datetime import datetime

from rxtrends.quality.raw_rows import profile_data_quality
from tests.support import month, make_raw_df, raw_row, collect_sorted_tuples


def test_counts_duplicates_and_invalid_values_including_null_keys(spark):
    # The invalid rows are synthetic.
    null_fields = dict.fromkeys(
        ["practice_code", "bnf_code", "bnf_description", "items"]
    )
    rows = [
        raw_row(),
        raw_row(),
        raw_row(received_at=datetime(2024, 7, 1)),
        raw_row(practice_code="Y01 "),
        raw_row(practice_code="Y998", items=-1),
        raw_row(practice_code="", bnf_code=""),
        raw_row(nic=None, actual_cost=2),
        raw_row(nic=2, actual_cost=None),
        *[raw_row("2019-02", **null_fields)] * 2,
        *[raw_row(None)] * 3,
    ]
    assert collect_sorted_tuples(
        profile_data_quality(make_raw_df(spark, rows).repartition(4))
    ) == [
        (month("2019-01"), 8, 4, 0, 1, 1, 0, 2, 1, 2),
        (month("2019-02"), 2, 0, 2, 0, 2, 2, 2, 0, 1),
        (None, 3, 1, 0, 0, 0, 0, 0, 0, 2),
    ]


def test_empty_input_returns_empty_profile(spark):
    assert profile_data_quality(make_raw_df(spark, [])).collect() == []
