"""Reader for the published CSV releases of the mid-year population estimates.

Line 1 is a title, line 2 is the header with columns in any order, and lines 3 to 7 are notes,
followed by one line per year. The year is in the ``CDID`` column.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    length,
    lit,
    posexplode,
    replace,
    split,
    transform,
    url_decode,
    when,
)

from rxtrends.functions.csv_fields import parse_csv_values
from rxtrends.functions.text import ascii_lower, is_full_match
from rxtrends.sources.files import escape_glob_path

HEADER_LINE = 2
FIRST_DATA_LINE = 8

# Scotland, Great Britain, England, the UK, England and Wales, Northern Ireland, Wales.
TERRITORIES = ("scpop", "gbpop", "enpop", "ukpop", "ewpop", "nipop", "wapop")

_COLUMNS = ["cdid", *TERRITORIES]


def read_release_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, line)`` rows from a release file or a directory of releases.

    A release has only one line per year, so each file is read whole to get exact line numbers.
    """
    # Spark URI-encodes the file name. Escape "+" so that url_decode does not turn it into a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    numbered_lines = posexplode(split("value", r"\r?\n")).alias("position", "line")
    return (
        spark.read.text(escape_glob_path(path), wholetext=True)
        .select(file_name.alias("file_name"), numbered_lines)
        .select("file_name", (col("position") + 1).alias("line_no"), "line")
    )


def _get_numeric_field(name: Column) -> Column:
    """Return the line's value for column ``name`` if it is all digits, otherwise null."""
    value = get("values", array_position("names", name) - 1)
    return when(is_full_match(value, "[0-9]+"), value)


def parse_releases(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into ``file_name``, ``line_no``, ``cdid`` and territory populations.

    A field that is missing, empty or not all digits is null. ``cdid_digits`` is the length of the
    year before casting.
    """
    line_no = col("line_no")
    digits = col("digits")
    header = F.max(when(line_no == HEADER_LINE, ascii_lower("line")))
    numeric_columns = [
        digits[index].try_cast("long").alias(name)
        for index, name in enumerate(_COLUMNS)
    ]
    return (
        lines_df.withColumn("header", header.over(Window.partitionBy("file_name")))
        .where(line_no >= FIRST_DATA_LINE)
        .withColumns(
            {"names": parse_csv_values("header"), "values": parse_csv_values("line")}
        )
        .withColumn("digits", transform(lit(_COLUMNS), _get_numeric_field))
        .select(
            "file_name",
            "line_no",
            length(digits[0]).alias("cdid_digits"),
            *numeric_columns
        )
    )


def scan_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read territory populations per release file, keeping only lines with a four-digit year."""
    return (
        parse_releases(read_release_lines(spark, path))
        .where(col("cdid_digits") == 4)
        .select("file_name", col("cdid").cast("int").alias("year"), *TERRITORIES)
    )
