"""Keyed, format-preserving pseudonymisation of PII in pure Spark SQL.

Each :class:`PiiFormat` defines a regex, validates matches, parses them as mixed-radix numbers, and
renders those numbers back in the original layout. A Feistel network permutes each number between
parsing and rendering. Pseudonyms therefore preserve length and validity, are consistent across
documents and notations, never collide, and are reversible with the key. The exception is dates
such as 25/12/2020, which are permuted separately so that they remain unambiguously day-first. No
lookup table or shuffle is needed.

Anyone with the key, or its digest from a query plan, can recover the original values. Treat the
job's query plans and event logs as being as sensitive as its input.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    year,
    zip_with,
)

from rxtrends.llm.expressions import let
from rxtrends.llm.feistel import permute


class PiiFormat(NamedTuple):
    """``read`` parses a match into a :func:`number` (null if invalid); ``write`` is its inverse."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def number(digits: Column, radices: Column) -> Column:
    return struct(
        digits.cast("array<long>").alias("digits"),
        radices.cast("array<long>").alias("radices"),
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_integers(value: Column, pattern: str = "[0-9]+") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    strings = replacements.cast("array<string>")
    segments = zip_with(
        split(value, pattern), strings, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _to_decimal_number(digits: Column) -> Column:
    return number(digits, array_repeat(lit(10), size(digits)))


def _luhn_sum(digits: Column) -> Column:
    weighted = transform(
        reverse(digits),
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return aggregate(weighted, lit(0).cast("long"), lambda acc, d: acc + d)


def _read_card(value: Column) -> Column:
    """Parse a Luhn-valid card number, excluding the two-digit network prefix and check digit."""
    digits = _extract_integers(value, "[0-9]")
    return when(
        _luhn_sum(digits) % 10 == 0,
        _to_decimal_number(F.slice(digits, 3, size(digits) - 3)),
    )


def _write_card(value: Column, digits: Column) -> Column:
    payload = concat(F.slice(_extract_integers(value, "[0-9]"), 1, 2), digits)
    check_digit = pmod(-_luhn_sum(array_append(payload, lit(0).cast("long"))), lit(10))
    return _replace_matches(value, "[0-9]", array_append(payload, check_digit))


def _iban_check_digits(value: Column) -> Column:
    """Compute an IBAN's mod-97 check digits, mapping letters to 10-35."""
    rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
    numbers = transform(
        _extract_matches(rotated, "[A-Z0-9]"), lambda c: conv(c, 36, 10).cast("int")
    )
    return 98 - aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _read_iban(value: Column) -> Column:
    """Parse the digits after the check digits. Letters (country and bank codes) are preserved."""
    is_valid = substring(value, 3, 2).cast("int") == _iban_check_digits(value)
    return when(
        is_valid, _to_decimal_number(_extract_integers(substr(value, lit(5)), "[0-9]"))
    )


def _write_iban(value: Column, digits: Column) -> Column:
    country = substring(value, 1, 2)
    account = _replace_matches(substr(value, lit(5)), "[0-9]", digits)
    check_digits = _iban_check_digits(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


# Match all phone digits except the first after a plus sign, which identifies the world zone.
_PHONE_DIGIT_PATTERN = r"(?<!\+)[0-9]"


def _read_phone(value: Column) -> Column:
    return _to_decimal_number(_extract_integers(value, _PHONE_DIGIT_PATTERN))


def _write_phone(value: Column, digits: Column) -> Column:
    return _replace_matches(value, _PHONE_DIGIT_PATTERN, digits)


def _read_ssn(value: Column) -> Column:
    """Parse an SSN, rejecting all-zero fields and the never-issued areas 666 and 900-999."""
    area, group, serial = (_extract_integers(value)[i] for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, number(digits, lit([898, 99, 9999])))


def _write_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _select_by_octet_width(
    octet: Column, one_digit: int, two_digit: int, three_digit: int
) -> Column:
    return (
        when(octet < 10, one_digit).when(octet < 100, two_digit).otherwise(three_digit)
    )


def _read_ipv4(value: Column) -> Column:
    """Parse each octet as its index among the octets with the same number of digits."""
    octets = _extract_integers(value)
    digits = transform(
        octets, lambda octet: octet - _select_by_octet_width(octet, 0, 10, 100)
    )
    radices = transform(
        octets, lambda octet: _select_by_octet_width(octet, 10, 90, 156)
    )
    return when(
        (array_max(octets) < 256) & ~value.rlike(r"\b0[0-9]"), number(digits, radices)
    )


def _write_ipv4(value: Column, digits: Column) -> Column:
    octets = zip_with(
        _extract_integers(value),
        digits,
        lambda octet, d: d + _select_by_octet_width(octet, 0, 10, 100),
    )
    return array_join(octets.cast("array<string>"), ".")


# The years 1900 to 2099 have 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = [17, 4297]
# Maps each date regex to its Spark date format.
_DATE_NOTATIONS = {
    "[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd",
    "[0-9]{4}/[0-9]{2}/[0-9]{2}": "yyyy/MM/dd",
    "[0-9]{2}/[0-9]{2}/[0-9]{4}": "MM/dd/yyyy",
    r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}": "dd.MM.yyyy",
}
_DATE_END_BOUNDARY = "(?![0-9]|[-./][0-9])"


def date_format(pattern: str, spark_format: str) -> PiiFormat:
    """Build a PII format for valid dates from 1900 to 2099 in a fixed-width Spark date format."""

    def read(value: Column) -> Column:
        parsed_date = try_to_date(value, spark_format)
        day_offset = datediff(parsed_date, lit(_FIRST_DAY))
        digits = array(
            floor(day_offset / _DAY_RADICES[1]), day_offset % _DAY_RADICES[1]
        )
        return when(
            parsed_date.between(_FIRST_DAY, _LAST_DAY),
            number(digits, lit(_DAY_RADICES)),
        )

    def write(_: Column, digits: Column) -> Column:
        day_offset = (digits[0] * _DAY_RADICES[1] + digits[1]).cast("int")
        return F.date_format(date_add(lit(_FIRST_DAY), day_offset), spark_format)

    return PiiFormat("date", pattern + _DATE_END_BOUNDARY, read, write)


# Non-leap-year dates whose day cannot be read as a month. The 7 x 7 leap days are handled separately.
_UNAMBIGUOUS_DAY_MONTHS = [
    f"{day:%d/%m}" for n in range(365) if (day := _FIRST_DAY + timedelta(n)).day > 12
]
_N_YEARS = 200
_FIRST_LEAP_YEAR = 1904
_LEAP_DAY = "29/02"


def _read_day_first_date(value: Column) -> Column:
    parsed_date = try_to_date(value, "dd/MM/yyyy")
    day_index = array_position(lit(_UNAMBIGUOUS_DAY_MONTHS), substring(value, 1, 5)) - 1
    digits = array(year(parsed_date) - _FIRST_DAY.year, day_index)
    regular_number = number(digits, lit([_N_YEARS, len(_UNAMBIGUOUS_DAY_MONTHS)]))
    leap_index = (year(parsed_date) - _FIRST_LEAP_YEAR) / 4
    leap_number = number(array(floor(leap_index / 7), leap_index % 7), lit([7, 7]))
    date_number = when(value.startswith(_LEAP_DAY), leap_number).otherwise(
        regular_number
    )
    return when(parsed_date.between(_FIRST_DAY, _LAST_DAY), date_number)


def _write_day_first_date(value: Column, digits: Column) -> Column:
    day_month = get(lit(_UNAMBIGUOUS_DAY_MONTHS), digits[1].cast("int"))
    regular_date = format_string("%s/%d", day_month, _FIRST_DAY.year + digits[0])
    leap_date = format_string(
        f"{_LEAP_DAY}/%d", _FIRST_LEAP_YEAR + 4 * (7 * digits[0] + digits[1])
    )
    return when(value.startswith(_LEAP_DAY), leap_date).otherwise(regular_date)


def character_format(
    kind: str, prefix: str, body: str, suffix: str, alphabets: Sequence[str]
) -> PiiFormat:
    """Build a PII format that replaces each ``body`` character with one from the same alphabet.

    ``prefix``, ``suffix`` and characters outside ``alphabets`` are preserved. The patterns must not
    contain capturing groups.
    """

    def extract_group(value: Column, group: int) -> Column:
        return regexp_extract(value, f"^({prefix})({body})({suffix})$", group)

    def find_alphabet(character: Column) -> Column:
        return coalesce(*(when(lit(a).contains(character), a) for a in alphabets))

    char_pattern = f"[{''.join(alphabets)}]"

    def read(value: Column) -> Column:
        characters = _extract_matches(extract_group(value, 2), char_pattern)
        return number(
            transform(characters, lambda c: position(c, find_alphabet(c)) - 1),
            transform(characters, lambda c: length(find_alphabet(c))),
        )

    def write(value: Column, digits: Column) -> Column:
        characters = zip_with(
            _extract_matches(extract_group(value, 2), char_pattern),
            digits,
            lambda c, digit: substring(find_alphabet(c), digit.cast("int") + 1, 1),
        )
        new_body = _replace_matches(extract_group(value, 2), char_pattern, characters)
        return concat(extract_group(value, 1), new_body, extract_group(value, 3))

    return PiiFormat(kind, prefix + body + suffix, read, write)


_ALPHANUMERIC = [string.digits, string.ascii_lowercase, string.ascii_uppercase]
# Hex letters have their own alphabets so that hex tokens remain valid hex.
_TOKEN_ALPHABETS = [
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
]
_NUMBER_END_BOUNDARY = r"(?![A-Za-z0-9]|[-.][0-9])"

# If several patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    character_format(
        "email",
        "",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}",
        r"[A-Za-z]{2,24}(?![A-Za-z0-9])",
        _ALPHANUMERIC,
    ),
    character_format(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])""",
        r"""[^\s"']{8,512}""",
        "",
        _TOKEN_ALPHABETS,
    ),
    character_format(
        "access_key", "A[KS]IA", "[A-Z0-9]{16}", "(?![A-Za-z0-9])", _ALPHANUMERIC
    ),
    PiiFormat(
        "card",
        "(?:2[2-7]|[3-6][0-9])[0-9]{2}"
        "(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
        + _NUMBER_END_BOUNDARY,
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        + _NUMBER_END_BOUNDARY,
        _read_iban,
        _write_iban,
    ),
    PiiFormat(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NUMBER_END_BOUNDARY,
        _read_ssn,
        _write_ssn,
    ),
    PiiFormat(
        "ipv4",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _NUMBER_END_BOUNDARY,
        _read_ipv4,
        _write_ipv4,
    ),
    PiiFormat(
        "date",
        "(?:1[3-9]|[23][0-9])/[0-9]{2}/[0-9]{4}" + _DATE_END_BOUNDARY,
        _read_day_first_date,
        _write_day_first_date,
    ),
    *(
        date_format(pattern, spark_format)
        for pattern, spark_format in _DATE_NOTATIONS.items()
    ),
    PiiFormat(
        "phone",
        r"(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9](?:[ -]?[0-9]){8,14})" + _NUMBER_END_BOUNDARY,
        _read_phone,
        _write_phone,
    ),
)

# A match must not start inside a word or a longer numeric sequence, such as a version number.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9][-.])"


def _permute_match(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Permute a match and return ``(kind, text)``. Invalid matches are unchanged, with null kind."""

    def dispatch(format_index: Column, func: Callable[[PiiFormat], Column]) -> Column:
        return coalesce(
            *(when(format_index == i, func(f)) for i, f in enumerate(formats))
        )

    def replace(format_index: Column, parsed: Column) -> Column:
        kind = when(
            parsed.isNotNull(), get(lit([f.kind for f in formats]), format_index)
        )
        pseudonym = let(
            permute(parsed["digits"], parsed["radices"], key, kind, inverse),
            lambda digits: dispatch(format_index, lambda f: f.write(value, digits)),
        )
        text = when(parsed.isNotNull(), pseudonym).otherwise(value)
        return struct(kind.alias("kind"), text.alias("text"))

    return let(
        coalesce(
            *(when(value.rlike(f"^(?:{f.pattern})$"), i) for i, f in enumerate(formats))
        ),
        lambda index: let(
            dispatch(index, lambda f: f.read(value)), lambda n: replace(index, n)
        ),
    )


def _permute_pii(
    text: Column | str, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Permute all PII values in a text and return ``(text, kinds)``, with one kind per value."""
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(f.pattern for f in formats)})"
    text = (col(text) if isinstance(text, str) else text).cast("string")

    def apply_replacements(replacements: Column) -> Column:
        kinds = coalesce(array_compact(replacements["kind"]), array())
        new_text = when(
            size(kinds) > 0, _replace_matches(text, pattern, replacements["text"])
        )
        return struct(new_text.otherwise(text).alias("text"), kinds.alias("kinds"))

    matches = _extract_matches(text, pattern)
    return let(
        transform(matches, lambda m: _permute_match(m, formats, key, inverse)),
        apply_replacements,
    )


def pseudonymise_text(
    text: Column | str, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Replace valid matches of ``formats`` with pseudonyms. Null or PII-free text is unchanged."""
    return _permute_pii(text, key, formats, inverse=False)["text"]


def restore_text(
    text: Column | str, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Reverse :func:`pseudonymise_text`, given the same key and formats."""
    return _permute_pii(text, key, formats, inverse=True)["text"]


def pseudonymise(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymise the ``text`` column of every row, as in :func:`pseudonymise_text`.

    Adds or replaces ``pii_kinds``, listing the kind of each replaced value in order of appearance.
    Null, empty and PII-free texts are unchanged and get an empty list. Rows are processed
    independently, so duplicates remain identical, and all other columns pass through.
    """
    result_df = documents.withColumn(
        "text", _permute_pii("text", key, formats, inverse=False)
    )
    return result_df.withColumns(
        {"text": col("text.text"), "pii_kinds": col("text.kinds")}
    )
