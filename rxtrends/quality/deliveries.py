"""Quality checks for CSV deliveries stored as tables.

``files_df`` has one ``(file_id, file_name, header)`` row per file, and ``lines_df`` has one
``(file_id, line)`` row per line after the header. Validation uses the same rules as for files in a
landing directory. Headers are parsed as data, so the query plan does not depend on the number of
distinct headers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    transform,
    upper,
    when,
)

from rxtrends.functions.csv_fields import QUOTED_TEXT_PATTERN, split_csv_fields
from rxtrends.functions.months import month_key, month_range
from rxtrends.functions.text import is_full_match
from rxtrends.schemas import LONG, TEXT, build_schema
from rxtrends.session import broadcast_if_small, create_local_dataframe
from rxtrends.sources.layout import REQUIRED_COLUMNS, NUMBER_FORMATS
from rxtrends.sources.table import Table

MALFORMED_LINES_SCHEMA = build_schema(
    file_id=LONG, file_name=TEXT, line=TEXT, reason=TEXT
)


def _parse_header_names() -> Column:
    """Parse ``header`` into lowercase names. As in a load, a stray quote affects only one name."""
    header = concat(lit(","), coalesce(rtrim("header", lit("\r\n")), lit("")))
    names = regexp_extract_all(
        lower(header), lit(f',((?:"{QUOTED_TEXT_PATTERN}"?)?[^,]*)'), 1
    )
    return transform(
        names, lambda name: regexp_replace(name, rf'\A"({QUOTED_TEXT_PATTERN})"?', "$1")
    )


def _missing_columns() -> Column:
    missing = array_except(lit(sorted(REQUIRED_COLUMNS)), _parse_header_names())
    return nullif(upper(array_join(missing, ",")), lit(""))


def _rejection_reason() -> Column:
    """Return the rejection reason for ``line``, or null if it is valid.

    Validates ``fields`` using the header's column count and numeric column indices.
    """
    is_fully_parsed = array_join("fields", ",") == col("line")
    invalid_number_flags = [
        ~is_full_match(get("fields", col(name)), f'{pattern}|"(?:{pattern})"')
        for name, pattern in NUMBER_FORMATS.items()
    ]
    is_well_formed = is_fully_parsed & (size("fields") == col("width"))
    reason = when(~is_well_formed, "bad_shape").when(
        greatest(*invalid_number_flags), "bad_number"
    )
    is_header = col("line") == col("header")
    return when(is_header & reason.isNotNull(), "repeated_header").otherwise(reason)


def check_month_sources(
    files_df: DataFrame, lines_df: DataFrame, first: date, last: date
) -> DataFrame:
    """Check that each month in the range has exactly one usable file and report its status.

    ``status`` is the first match among missing, ambiguous, bad_header, empty and ok.
    """
    months_df = create_local_dataframe(
        files_df.sparkSession, [[m] for m in month_range(first, last)], "month date"
    )
    file_stats_df = (
        files_df.withColumn("missing_columns", _missing_columns())
        .join(lines_df.groupBy("file_id").count(), "file_id", "left")
        .groupBy(col("file_name").alias("month_key"))
        .agg(
            count("*").alias("files"),
            F.sum("count").alias("lines"),
            when(count("*") == 1, F.max("missing_columns")).alias("missing_columns"),
        )
    )
    status = (
        when(col("files") == 0, "missing")
        .when(col("files") > 1, "ambiguous")
        .when(col("missing_columns").isNotNull(), "bad_header")
        .when(col("lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        months_df.withColumn("month_key", month_key())
        .join(file_stats_df, "month_key", "left")
        .fillna(0, ["files", "lines"])
        .select(
            "month",
            "month_key",
            "files",
            "lines",
            status.alias("status"),
            "missing_columns",
        )
    )


def find_malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each non-empty line that a load would reject, unmodified and with its ``reason``."""
    field_indices = [
        (array_position("names", n) - 1).cast("int").alias(n) for n in NUMBER_FORMATS
    ]
    layouts_df = files_df.withColumn("names", _parse_header_names()).select(
        "file_id", "file_name", "header", size("names").alias("width"), *field_indices
    )
    return (
        lines_df.where(col("line") != "")
        .select("file_id", "line")
        .join(broadcast_if_small(layouts_df), "file_id")
        # The generator blocks predicate pushdown, so the filter below does not re-split each line.
        .withColumn("fields", explode(array(split_csv_fields("line"))))
        .select("file_id", "file_name", "line", _rejection_reason().alias("reason"))
        .where(col("reason").isNotNull())
    )


def get_quarantine_table(spark: SparkSession, table_dir: str) -> Table:
    """Return the quarantine table of malformed lines stored in ``table_dir``."""
    return Table(spark, table_dir, MALFORMED_LINES_SCHEMA)


def quarantine(files_df: DataFrame, lines_df: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the quarantine table in ``table_dir`` with the malformed lines and read it back."""
    table = get_quarantine_table(files_df.sparkSession, table_dir)
    table.replace_all(find_malformed_lines(files_df, lines_df).hint("rebalance"))
    return table.read()
