"""Discovery and reading of monthly CSV extracts in the landing directory.

A monthly extract is named exactly ``EPD_YYYYMM``, without an extension, and may be nested at any
depth. It is either a single file or a directory of part files that each start with a header line.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    left,
    length,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    sort_array,
    substring,
    substring_index,
    unix_millis,
    when,
)

from rxtrends import schemas
from rxtrends.session import create_local_dataframe
from rxtrends.sources.files import FileSystem, base_name, escape_glob_path
from rxtrends.sources.layout import CsvLayout, with_parsed_columns

_EXTRACT_NAME = "EPD_(?!0000)([0-9]{4})(0[1-9]|1[0-2])"


@dataclass(frozen=True)
class Delivery:
    """Listing metadata for an extract: its path, month, file paths and total size in bytes."""

    path: str
    month: date
    files: tuple[str, ...]
    size: int


@dataclass(frozen=True)
class Extract(Delivery):
    """A delivery with the CSV layout parsed from each file's header."""

    layouts: tuple[CsvLayout, ...]

    @property
    def missing_columns(self) -> str | None:
        """Required columns missing from the first incomplete header; None if all are complete."""
        return next(
            filter(None, (layout.missing_columns for layout in self.layouts)), None
        )


def parse_extract_month(path: str) -> date | None:
    """Parse the month from a file or directory name, or return None if it is not an extract."""
    match = re.fullmatch(_EXTRACT_NAME, base_name(path))
    return date(int(match[1]), int(match[2]), 1) if match else None


def get_delivery_path(path_col: str) -> Column:
    """Return the extract directory for a part file, or the file's own path otherwise."""
    return regexp_replace(path_col, rf"(/{_EXTRACT_NAME})/[^/]*\z", "$1")


def _list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each non-empty ``file`` with its delivery ``path``, without opening any files."""
    listing_df = spark.read.load(
        escape_glob_path(landing_dir), "binaryFile", recursiveFileLookup=True
    )
    return listing_df.withColumns(
        {"file": col("path"), "path": get_delivery_path("path")}
    )


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List ``(path, files, size, modified)`` per file or extract directory in ``landing_dir``."""
    files_by_delivery = _list_landed_files(spark, landing_dir).groupBy("path")
    return files_by_delivery.agg(
        sort_array(collect_list("file")).alias("files"),
        F.sum("length").alias("size"),
        unix_millis(F.max("modificationTime")).alias("modified"),
    )


def collect_deliveries(listing_rows: Iterable[Row]) -> list[Delivery]:
    """Build deliveries from the :func:`list_landing` rows that have a valid extract name."""
    dated_rows = ((row, parse_extract_month(row.path)) for row in listing_rows)
    return [
        Delivery(row.path, month, tuple(row.files), row.size)
        for row, month in dated_rows
        if month
    ]


def find_deliveries(
    spark: SparkSession, landing_dir: str, months: Iterable[date] | None = None
) -> list[Delivery]:
    """Find the extracts under ``landing_dir``, sorted by path and optionally filtered by month."""
    name_pattern = (
        _EXTRACT_NAME if months is None else "|".join(f"EPD_{m:%Y%m}" for m in months)
    )
    matched_df = _list_landed_files(spark, landing_dir).where(
        col("path").rlike(rf"/(?:{name_pattern})\z")
    )
    sizes_by_delivery = defaultdict(dict)
    for path, file, size in sorted(
        matched_df.select("path", "file", "length").collect()
    ):
        sizes_by_delivery[path][file] = size
    return [
        Delivery(
            path, parse_extract_month(path), tuple(file_sizes), sum(file_sizes.values())
        )
        for path, file_sizes in sizes_by_delivery.items()
    ]


def inspect_headers(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[Extract]:
    """Determine the layout of each delivered file by reading only its header line."""
    if not deliveries:
        return []
    paths = [path for delivery in deliveries for path in delivery.files]
    headers = FileSystem(spark, paths[0]).first_lines(paths)
    layout_by_path = dict(zip(paths, map(CsvLayout, headers), strict=True))
    return [
        Extract(
            **vars(delivery),
            layouts=tuple(layout_by_path[path] for path in delivery.files),
        )
        for delivery in deliveries
    ]


def read_lines(spark: SparkSession, extracts: Sequence[Extract]) -> DataFrame:
    """Read each non-empty line of ``extracts`` with its typed values or rejection ``reason``.

    Files with the same header are scanned together as text, so a large file is split across many
    tasks. Each file's header line is included in the result as a ``repeated_header``. Lines end in
    LF or CRLF; a carriage return anywhere else is part of its field.
    """
    paths_by_layout = defaultdict(list)
    for extract in extracts:
        for path, layout in zip(extract.files, extract.layouts, strict=True):
            paths_by_layout[layout].append(escape_glob_path(path))
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    line_columns = col("_metadata.file_path").alias("path"), line.alias("line")
    validated_dfs = [
        layout.vet(spark.read.text(paths, lineSep="\n").select(*line_columns))
        for layout, paths in paths_by_layout.items()
    ]
    year = substring("file_name", 5, 4)
    month_num = substring("file_name", 9, 2)
    return (
        with_parsed_columns(
            reduce(DataFrame.unionByName, validated_dfs).where(col("line") != "")
        )
        .withColumn("file_name", _get_extract_name("path"))
        .withColumn("month", make_date(year, month_num, lit(1)))
    )


def scan_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read valid lines as typed practice-level rows, skipping extracts missing required columns."""
    extracts = inspect_headers(spark, find_deliveries(spark, landing_dir))
    valid_extracts = [extract for extract in extracts if not extract.missing_columns]
    if not valid_extracts:
        return create_local_dataframe(spark, [], schemas.EXTRACT_ROWS)
    return (
        read_lines(spark, valid_extracts)
        .where(isnull("reason"))
        .to(schemas.EXTRACT_ROWS)
    )


def _get_extract_name(path_col: str) -> Column:
    """Return the extract name from a file or its parent; see :func:`get_delivery_path`."""
    parent_and_file = substring_index(path_col, "/", -2)
    return regexp_extract(parent_and_file, f"(?<![^/]){_EXTRACT_NAME}(?![^/])", 0)
