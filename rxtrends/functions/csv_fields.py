"""Parsing for the CSV dialect of all inputs: one record per line, optionally double-quoted fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

# Patterns for the contents of quoted and unquoted fields. Possessive quantifiers prevent
# backtracking, so matching stays linear even on long or malformed lines.
QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
UNQUOTED_TEXT_PATTERN = '[^,"]*+'

# \G anchors each match to the end of the previous one.
_NEXT_FIELD_PATTERN = rf'\G("{QUOTED_TEXT_PATTERN}"|{UNQUOTED_TEXT_PATTERN}),'
_OUTER_OR_DOUBLED_QUOTE = r'\A"|"\z|(")"'


def split_csv_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)


def parse_csv_values(line: Column | str) -> Column:
    """Parse a line into any number of unquoted values, stopping at the first malformed field."""
    fields = split_csv_fields(line)
    return transform(
        fields, lambda field: regexp_replace(field, _OUTER_OR_DOUBLED_QUOTE, "$1")
    )
