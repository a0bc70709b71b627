"""Test validation of deliveries stored as tables. Headers and malformed lines are synthetic."""

from itertools import product

from rxtrends.functions.months import month_range
from rxtrends.quality.deliveries import check_month_sources, find_malformed_lines
from rxtrends.session import create_local_dataframe
from rxtrends.sources.layout import CsvLayout
from tests.support import EXTRACT_HEADER, month, collect_sorted_tuples

FILES = "file_id long, file_name string, header string"
LINES = "file_id long, line string"


def test_missing_columns_match_ingestion_for_headers_with_stray_quotes(spark):
    other_columns = EXTRACT_HEADER.replace("ITEMS,", "")
    fragments = ["".join(parts) for parts in product(["", '"', ",", "Items"], repeat=4)]
    headers = [None, "", f"{EXTRACT_HEADER}\r"]
    headers += [
        header
        for text in fragments
        for header in (f"{text},{other_columns}", f"{other_columns},{text}")
    ]
    months = list(month_range(month("1950-01"), month("2020-01")))[: len(headers)]
    rows = [(n, f"EPD_{months[n]:%Y%m}", header) for n, header in enumerate(headers)]
    files_df = create_local_dataframe(spark, rows, FILES)
    lines_df = create_local_dataframe(spark, [], LINES)
    result = (
        check_month_sources(files_df, lines_df, months[0], months[-1])
        .orderBy("month")
        .collect()
    )
    assert [row.missing_columns for row in result] == [
        CsvLayout(h).missing_columns for h in headers
    ]


def test_malformed_line_reasons_match_ingestion(spark):
    layout = CsvLayout('name,"Items"')
    raw_lines = {
        "".join(parts) for parts in product(["", '"', ",", "7", "é"], repeat=6)
    } - {""}
    lines_df = create_local_dataframe(
        spark, [(1, line) for line in [layout.header, *raw_lines]], LINES
    )
    expected_df = lines_df.withColumn("reason", layout.fault()).dropna()
    actual_df = find_malformed_lines(
        create_local_dataframe(spark, [(1, "file", layout.header)], FILES), lines_df
    )
    assert collect_sorted_tuples(actual_df, "line", "reason") == collect_sorted_tuples(
        expected_df, "line", "reason"
    )


def test_supports_distinct_header_per_file(spark):
    files_df = spark.range(20_000).selectExpr(
        "id AS file_id", "'file' AS file_name", "concat('NIC,note_', id) AS header"
    )
    lines_df = files_df.selectExpr(
        "file_id", "explode(array(header, '1.5,x', 'x,1.5', '1', '')) AS line"
    )
    counts = dict(
        find_malformed_lines(files_df, lines_df).groupBy("reason").count().collect()
    )
    assert counts == dict.fromkeys(
        ["repeated_header", "bad_number", "bad_shape"], 20_000
    )
