"""Case folding and pattern matching on text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    lit,
    octet_length,
    rlike,
    translate,
    upper,
    when,
)

# Regex flag that makes a dot match everything except a line feed, as in most other tools.
UNIX_LINES = "(?d)"


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only.

    ``upper`` is much faster than ``translate``, but would also turn letters such as ``ı`` into
    ASCII ones, so it is only applied to ASCII-only text.
    """
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, ascii_lowercase, ascii_uppercase)
    return when(is_ascii, upper(text)).otherwise(translated)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def contains_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the regex ``pattern`` matches anywhere in ``text``."""
    return rlike(text, lit(UNIX_LINES + pattern))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the regex ``pattern`` matches all of ``text``."""
    return contains_pattern(text, rf"\A(?:{pattern})\z")


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaping ``$`` to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044") + "'"
    )
