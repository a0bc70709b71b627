"""Tests for the extract and population release readers and the CSV export.

The malformed lines in these tests are synthetic.
"""

import csv
import io
import random
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rxtrends import schemas
from rxtrends.functions.csv_fields import parse_csv_values
from rxtrends.session import create_local_dataframe
from rxtrends.sources.landing import find_deliveries, parse_extract_month, scan_extracts
from rxtrends.sources.layout import (
    NUMBER_FORMATS,
    TEXT_COLUMNS,
    CsvLayout,
    with_parsed_columns,
)
from rxtrends.sources.population_csv import scan_releases
from rxtrends.sources.series_csv import HEADER, export_series, read_series
from tests.support import (
    EXTRACT_HEADER,
    extract_line,
    write_landing_extract,
    month,
    collect_sorted_tuples,
)

TEXT_LAST_LAYOUT = CsvLayout(",".join([*NUMBER_FORMATS, *TEXT_COLUMNS]))
TEXT_FIRST_LAYOUT = CsvLayout(EXTRACT_HEADER)


def parse_csv_strict(line):
    """Parse a line with Python's CSV reader; return None if it is invalid or won't round-trip."""
    try:
        values = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    remaining = f"{line},"
    for value in values:
        needs_quotes = remaining.startswith('"') or '"' in value
        field = '"' + value.replace('"', '""') + '",' if needs_quotes else f"{value},"
        if not remaining.startswith(field):
            return None
        remaining = remaining.removeprefix(field)
    return None if remaining else [value or None for value in values]


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_lines_df(spark, lines):
    return create_local_dataframe(spark, [[line] for line in lines], "line string")


def split_lines(spark, layout, lines):
    """Map each line to the values parsed by ``layout`` in header order, or None if malformed."""
    parsed_rows = (
        with_parsed_columns(layout.vet(make_lines_df(spark, lines)))
        .toArrow()
        .to_pylist()
    )
    return {
        row["line"]: None if row["reason"] else [row[n] for n in layout.names]
        for row in parsed_rows
    }


@pytest.mark.parametrize(("letters", "longest"), [('é,"', 7), ('\\ \t#\0﻿￿,"', 4)])
def test_layout_parsing_matches_strict_reader_for_all_short_strings(
    spark, letters, longest
):
    texts = enumerate_strings(letters, longest)
    for layout, template in {
        TEXT_FIRST_LAYOUT: "{text}{rest}",
        TEXT_LAST_LAYOUT: "{rest}{text}",
    }.items():
        lines = {
            template.format(text=t, rest="," * count)
            for t in texts
            for count in range(4, 8)
        }
        expected = {line: parse_csv_strict(line) or [] for line in lines}
        assert split_lines(spark, layout, lines) == {
            line: values if len(values) == 8 else None
            for line, values in expected.items()
        }


def test_parse_csv_values_matches_strict_reader_for_any_field_count(spark):
    expected = {
        line: parse_csv_strict(line)
        for line in enumerate_strings('é,"', 7)
        if parse_csv_strict(line)
    }
    parsed_rows = (
        make_lines_df(spark, expected)
        .select("line", parse_csv_values("line"))
        .collect()
    )
    assert {
        line: [value or None for value in values] for line, values in parsed_rows
    } == expected


def test_long_fields_are_parsed_without_truncation(spark):
    values = [1, 2, 3, 4, "P", "code", "label", 'a "b", ' * 100_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    line = buffer.getvalue()
    assert split_lines(spark, TEXT_LAST_LAYOUT, [line, line[:-1]]) == {
        line: values,
        line[:-1]: None,
    }


@pytest.mark.parametrize("header", ["", "x" * 200_000, '"PRACTICE_CODE'], ids=len)
def test_malformed_header_reports_missing_columns(header):
    assert "BNF_CODE" in CsvLayout(header).missing_columns


@pytest.mark.parametrize(
    "name",
    [
        "epd_202211",
        "EPD_202211.csv",
        "EPD_202213",
        "EPD_202200",
        "XEPD_202211",
        "EPD_202211\n",
    ],
)
def test_parse_extract_month_returns_none_for_invalid_names(name):
    assert parse_extract_month(f"/landing/{name}") is None


def test_each_file_is_parsed_using_its_own_header(spark, landing):
    write_landing_extract(
        landing, "EPD_201401", '00012,0501,"a, ""b""", Crème ,007,-1.5,"",'
    )
    other_columns = EXTRACT_HEADER.replace("ITEMS,", "").lower().split(",")
    reordered_header = ",".join(['"Items"', "x", *reversed(other_columns)])
    write_landing_extract(
        landing,
        "deep/er/EPD_201402",
        "1,unused,4,3,2,name,label,code,P",
        header=reordered_header,
    )
    write_landing_extract(landing, "EPD_201403", "P,1", header="PRACTICE_CODE,ITEMS")
    assert collect_sorted_tuples(scan_extracts(spark, landing).drop("file_name")) == [
        (
            month("2014-01"),
            "00012",
            "0501",
            'a, "b"',
            " Crème ",
            7,
            Decimal("-1.5"),
            None,
            None,
        ),
        (month("2014-02"), "P", "code", "label", "name", 1, 2, 3, 4),
    ]


def test_accepts_utf8_bom_and_crlf_line_endings(spark, landing):
    text = f"{EXTRACT_HEADER}\r\n{extract_line(3)}\r\n"
    Path(landing, "EPD_201401").write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted_tuples(
        scan_extracts(spark, landing), "items", "total_quantity"
    ) == [(3, 10)]


@pytest.mark.parametrize(
    "folder", ["with space", "50%20+é", "[a]{b,c}*", "k=v", "OLD_EPD_200001"]
)
def test_folder_names_with_special_characters(spark, landing, folder):
    write_landing_extract(landing, f"{folder}/EPD_201401", extract_line(3))
    write_landing_extract(landing, "EPD_201402", extract_line(4))
    rows = collect_sorted_tuples(scan_extracts(spark, landing), "month", "items")
    assert rows == [(month("2014-01"), 3), (month("2014-02"), 4)]


def test_reads_extract_from_directory_of_part_files(spark, landing):
    write_landing_extract(landing, "EPD_201401/part-0", extract_line(1))
    write_landing_extract(
        landing,
        "EPD_201401/part-1",
        f"x,{extract_line(2)}",
        header=f"EXTRA,{EXTRACT_HEADER}",
    )
    Path(landing, "EPD_201401/_SUCCESS").touch()
    rows = collect_sorted_tuples(scan_extracts(spark, landing), "file_name", "items")
    assert rows == [("EPD_201401", 1), ("EPD_201401", 2)]


def test_large_file_is_split_into_multiple_partitions(spark, landing):
    write_landing_extract(landing, "EPD_201401", *map(extract_line, range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    df = scan_extracts(session, landing)
    assert df.rdd.getNumPartitions() > 10
    assert collect_sorted_tuples(df, "items") == [(items,) for items in range(2000)]


def test_empty_landing_dir_returns_no_rows_and_missing_dir_raises(spark, landing):
    assert scan_extracts(spark, landing).collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        find_deliveries(spark, f"{landing}/absent")


def test_release_metadata_rows_are_skipped_by_position(spark, tmp_path):
    lines = ["Title", 'enpop,"CDID"', *["5,1900"] * 5]
    lines += ['"10","2001"', "x,2002", "7,2002", "1,202", "3"]
    (tmp_path / "my release.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_tuples(
        scan_releases(spark, str(tmp_path)), "file_name", "year", "enpop", "ukpop"
    ) == [
        ("my release.csv", 2001, 10, None),
        ("my release.csv", 2002, 7, None),
        ("my release.csv", 2002, None, None),
    ]


def test_export_writes_fixed_header_and_indexed_rows_in_date_order(spark, tmp_path):
    points = [("a-1", date(2014, 2, 1), None, None), ("a-1", date(2014, 1, 1), 12, 0.5)]
    export_series(
        create_local_dataframe(spark, points, schemas.SERIES), str(tmp_path), ["a-1"]
    )
    text = (tmp_path / "a-1.csv").read_text()
    assert text == ",date,items,ItemsPer1000\n0,2014-01-01,12,0.5\n1,2014-02-01,,\n"
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["a-1.csv"]


def test_export_preserves_precision(spark, tmp_path):
    rng = random.Random(1)
    points = [
        (
            "a",
            date(1950 + n, 1, 1),
            rng.randrange(-(2**63), 2**63),
            rng.random() * 10.0**n,
        )
        for n in range(-50, 50)
    ]
    export_series(
        create_local_dataframe(spark, points, schemas.SERIES), str(tmp_path), ["a"]
    )
    assert (
        collect_sorted_tuples(read_series(spark, str(tmp_path), ["a"]).drop("idx"))
        == points
    )


def test_export_overwrites_cohort_files_and_preserves_unrelated_files(spark, tmp_path):
    def export(*points):
        export_series(
            create_local_dataframe(spark, points, schemas.SERIES),
            str(tmp_path),
            ["a", "b"],
        )

    (tmp_path / "notes.txt").write_text("keep me")
    export(("a", date(2014, 1, 1), 1, 1.0), ("b", date(2014, 1, 1), 1, 1.0))
    export(("a", date(2015, 1, 1), 2, 2.0))
    assert collect_sorted_tuples(
        read_series(spark, str(tmp_path), ["a", "b"]), "cohort", "items"
    ) == [("a", 2)]
    assert (tmp_path / "b.csv").read_text() == f"{HEADER}\n"
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_rejects_path_traversal_in_cohort_id(spark, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        export_series(
            create_local_dataframe(spark, [], schemas.SERIES), str(tmp_path), ["../a"]
        )


def test_read_series_accepts_float_formatted_item_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n0,2014-01-01,12.0,1\n1,2014-02-01,1.2345678E7,2\n"
    )
    assert collect_sorted_tuples(read_series(spark, str(tmp_path), ["a"]), "items") == [
        (12,),
        (12345678,),
    ]


@pytest.mark.parametrize(
    "line", ["0,2014-01-01,many,1", "0,2014-01-01,1.5,1", "0,soon,1,1"]
)
def test_read_series_rejects_malformed_file(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|not a whole number"):
        read_series(spark, str(tmp_path), ["a"]).collect()
