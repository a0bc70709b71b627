"""CSV layout of a monthly extract: column mapping by header name and line validation.

Spark's CSV reader silently repairs stray quotes and rounds numbers, but malformed lines must be
detected. Instead, one regular expression is built per header, which validates a line and extracts
its required fields in a single match.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from rxtrends import schemas
from rxtrends.functions.csv_fields import UNQUOTED_TEXT_PATTERN, QUOTED_TEXT_PATTERN

TEXT_COLUMNS = ("practice_code", "bnf_code", "bnf_chapter_plus_code", "bnf_description")

# Numeric formats that cast losslessly to each column's type. Empty values are also allowed.
_AMOUNT_FORMAT = r"-?[0-9]{1,13}(?:\.[0-9]{1,5})?|"
NUMBER_FORMATS = {
    "items": "-?[0-9]{1,18}|",
    "nic": _AMOUNT_FORMAT,
    "actual_cost": _AMOUNT_FORMAT,
    "total_quantity": _AMOUNT_FORMAT,
}

REQUIRED_COLUMNS = (*TEXT_COLUMNS, *NUMBER_FORMATS)

# Delimits the extracted fields, since a newline is the only character a line cannot contain.
_SEPARATOR = "\n"


@dataclass(frozen=True)
class CsvLayout:
    """The columns defined by a CSV header and the resulting validation rules for each ``line``.

    The case, quoting and order of column names do not matter, and extra columns are allowed.
    """

    header: str

    @cached_property
    def names(self) -> list[str]:
        """Lowercase column names. An unparseable header yields a single unnamed column."""
        try:
            return [name.lower() for name in next(csv.reader([self.header]))] or [""]
        except csv.Error:
            return [""]

    @property
    def missing_columns(self) -> str | None:
        """Missing required columns as a sorted, uppercase, comma-separated string, or None."""
        return (
            ",".join(sorted(set(REQUIRED_COLUMNS).difference(self.names))).upper()
            or None
        )

    def fault(self) -> Column:
        """Return ``repeated_header``, ``bad_number`` or ``bad_shape``, or null for a valid line.

        A line is valid if it is well-formed, has one field per column and has no malformed numbers.
        """
        line = col("line")
        return (
            when(line.rlike(self._line_pattern(NUMBER_FORMATS)), None)
            .when(line == self.header, "repeated_header")
            .when(line.rlike(self._line_pattern({})), "bad_number")
            .otherwise("bad_shape")
        )

    def vet(self, lines_df: DataFrame) -> DataFrame:
        """Validate each line and extract its required fields.

        Adds ``reason`` from :meth:`fault`, and ``picked`` for :func:`with_parsed_columns`.
        """
        field_indices = (self.names.index(name) for name in REQUIRED_COLUMNS)
        replacement = _SEPARATOR.join(
            f"${2 * index + 1}${2 * index + 2}" for index in field_indices
        )
        extracted_fields = regexp_replace(
            "line", self._line_pattern(NUMBER_FORMATS), replacement
        )
        # regexp_replace leaves non-matching lines unchanged, so only those need to be classified.
        reason = when(col("picked") == col("line"), self.fault())
        return lines_df.withColumn("picked", extracted_fields).withColumn(
            "reason", reason
        )

    def _line_pattern(self, formats: Mapping[str, str]) -> str:
        """Build a full-line regex with two capture groups per field: quoted and unquoted text."""
        field_patterns = (
            f'(?:"({formats.get(name, QUOTED_TEXT_PATTERN)})"|({formats.get(name, UNQUOTED_TEXT_PATTERN)}))'
            for name in self.names
        )
        return rf"\A{','.join(field_patterns)}\z"


def with_parsed_columns(validated_df: DataFrame) -> DataFrame:
    """Add the typed required columns to validated lines of any layout; null if empty or invalid."""
    unescaped = replace("picked", lit('""'), lit('"'))
    fields = when(isnull("reason"), split(unescaped, _SEPARATOR)).alias("fields")
    typed_columns = {
        name: nullif(col("fields")[index], lit("")).cast(schemas.RAW[name].dataType)
        for index, name in enumerate(REQUIRED_COLUMNS)
    }
    other_columns = validated_df.drop("picked", "reason").columns
    # The generator blocks predicate pushdown. With a plain projection, each downstream filter
    # would re-evaluate the regex.
    split_df = validated_df.select(
        *other_columns, inline(array(struct("reason", fields)))
    )
    return split_df.withColumns(typed_columns).drop("fields")
