"""User-defined cohorts specified as SQL filter expressions.

A filter may use comparisons, ``IN``, ``BETWEEN``, ``IS NULL``, ``LIKE`` with or without ``ESCAPE``,
``REGEXP``, ``AND``, ``OR``, ``NOT``, parentheses, ``+``, ``-``, ``*``, ``||`` and the functions in
``_FUNCTIONS``. Patterns must be literals. ``LIKE``, ``lower`` and ``upper`` fold ASCII case only,
and backslashes in string literals are not escapes. Spark parses the filter; this module only checks
its tokens against an allowlist, so that user-supplied SQL cannot access data outside the current
row or fail a job shared by many cohorts.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from rxtrends import schemas
from rxtrends.functions.text import UNIX_LINES, sql_literal
from rxtrends.operators.cohorts import Cohort
from rxtrends.session import create_local_dataframe

log = logging.getLogger(__name__)

FILTER_COLUMNS = (
    "bnf_code",
    "bnf_name",
    "bnf_chapter_code",
    "bnf_section_code",
    "bnf_subsection_code",
)
FACT_COLUMNS = tuple(schemas.FACTS.names)
# Filters are inlined into the query plan, which does not scale much beyond this limit.
MAX_DEFINITIONS = 20_000


class _SqlFragment(NamedTuple):
    """A Spark SQL filter fragment and its type-checking ``form``, with strings replaced by binary.

    Spark implicitly casts strings to numbers or booleans and only fails at runtime. It does not
    coerce binary to either, so analysing ``form`` catches these type errors up front.
    """

    sql: str
    form: str


def _plain_fragment(sql: str) -> _SqlFragment:
    return _SqlFragment(sql, sql)


def _text_fragment(sql: str) -> _SqlFragment:
    return _SqlFragment(sql, "X''")


def _text_function_fragments(
    name: str, extra_args: str = ""
) -> tuple[_SqlFragment, _SqlFragment]:
    closing = f"{extra_args})"
    return _SqlFragment(f"{name}(", f"binary({name}("), _SqlFragment(
        closing, f"{closing})"
    )


# Opening and closing SQL fragments for a call to each allowed function.
_FUNCTIONS = {
    **{
        name: _text_function_fragments(name)
        for name in "substr substring trim ltrim rtrim replace".split()
    },
    "lower": _text_function_fragments(
        "translate", f", '{ascii_uppercase}', '{ascii_lowercase}'"
    ),
    "upper": _text_function_fragments(
        "translate", f", '{ascii_lowercase}', '{ascii_uppercase}'"
    ),
    **{
        n: (_plain_fragment(f"{n}("), _plain_fragment(")"))
        for n in "length instr coalesce ifnull abs".split()
    },
}
_KEYWORDS = (
    "and or not in between is null true false = == != <> < <= > >= , + - * ||".split()
)
_TOKEN = re.compile(
    r"(?P<operator>like|regexp)\s*(?P<bracket>\(\s*)?'(?P<pattern>(?:[^']|'')*)'(?(bracket)\s*\))"
    r"(?:\s*escape\s*'(?P<escape>[^'])')?"
    r"|'(?P<text>(?:[^']|'')*)'"
    rf"|(?P<function>{'|'.join(_FUNCTIONS)})\s*\("
    r"""|(?P<number>[0-9]+(?:\.[0-9]+)?\b)|"\w+"|`\w+`|\w+|[=!<>|]+|--|\S""",
    re.IGNORECASE,
)


class ScreenedCohorts(NamedTuple):
    """Validation result: the accepted cohorts and the rejection reasons keyed by cohort id."""

    accepted: list[Cohort]
    rejected: dict[str, str]


def _to_regex_literal(token: re.Match) -> str:
    """Convert a pattern token to a regex literal. ``ILIKE`` would also fold non-ASCII case."""
    pattern = token["pattern"].replace("''", "'")
    if token["operator"].lower() == "regexp":
        return sql_literal(UNIX_LINES + pattern)
    escape = re.escape(token["escape"]) if token["escape"] else "(?!)"

    def translate(match: re.Match) -> str:
        if match["escaped"] is not None:
            return re.escape(match["escaped"]) or "(?!)"
        return {"%": ".*", "_": "."}.get(match[0][0]) or re.escape(match[0])

    body = re.sub(f"(?s){escape}(?P<escaped>.?)|%+|.", translate, pattern)
    return sql_literal(rf"(?is)\A{body}\z")


def _column_fragment(name: str) -> _SqlFragment:
    """Reference a column, casting dates to ISO strings and measures to double to avoid overflow."""
    data_type = schemas.FACTS[name].dataType
    if data_type in (schemas.TEXT, schemas.DATE):
        return _text_fragment(name if data_type == schemas.TEXT else f"string({name})")
    return _SqlFragment(f"double({name})", "double(0)")


def _parse_condition(
    condition: str, columns: Sequence[str], numbers_as_text: bool
) -> Iterator[_SqlFragment]:
    call_stack = []
    for token in _TOKEN.finditer(condition):
        lexeme = token[0].lower()
        function = (token["function"] or "").lower()
        if token["operator"]:
            yield _SqlFragment(f"RLIKE {_to_regex_literal(token)}", "RLIKE 0")
        elif token["text"] is not None:
            yield _text_fragment(sql_literal(token["text"].replace("''", "'")))
        elif token["number"]:
            yield (
                _text_fragment(sql_literal(lexeme.lstrip("0") or "0"))
                if numbers_as_text
                else _plain_fragment(lexeme)
            )
        elif function or lexeme == "(":
            call_stack.append(function)
            yield _FUNCTIONS[function][0] if function else _plain_fragment("(")
        elif lexeme == ")" and call_stack:
            yield (
                _FUNCTIONS[closed][1]
                if (closed := call_stack.pop())
                else _plain_fragment(")")
            )
        elif lexeme.strip('"`') in columns:
            yield _column_fragment(lexeme.strip('"`'))
        elif lexeme == "," and call_stack and call_stack[-1].endswith("trim"):
            raise ValueError("only spaces can be trimmed")
        elif lexeme in _KEYWORDS:
            yield _plain_fragment(token[0])
        else:
            raise ValueError(f"{token[0]!r} is not allowed here")


def _is_well_formed(fragments: Sequence[_SqlFragment], probe_df: DataFrame) -> bool:
    try:
        probe_df.selectExpr(
            f"CASE WHEN {' '.join(frag.form for frag in fragments)} THEN 1 END"
        )
    except PySparkException:
        return False
    return True


def _to_spark_sql(
    condition: str | None, columns: Sequence[str], probe_df: DataFrame
) -> str:
    """Translate a filter to Spark SQL, type-check it and dry-run it on the one-row ``probe_df``.

    If type checking fails, numeric literals are retried as strings (``bnf_chapter_code = 13``).
    """
    if condition is None or not condition.strip():
        raise ValueError("there is no condition")
    candidates = (
        list(_parse_condition(condition, columns, as_text)) for as_text in (False, True)
    )
    fragments = next(
        (parsed for parsed in candidates if _is_well_formed(parsed, probe_df)), None
    )
    if fragments is None:
        raise ValueError("it is not a well-formed predicate")
    sql = " ".join(frag.sql for frag in fragments)
    regex_checks = [
        f"'' {frag.sql}" for frag in fragments if frag.sql.startswith("RLIKE")
    ]
    try:
        probe_df.selectExpr(sql, *regex_checks).collect()
    except PySparkException as error:
        raise ValueError(
            "a regular expression or a number in it is not valid"
        ) from error
    return sql


def screen_definitions(
    definitions: DataFrame, columns: Sequence[str] = FILTER_COLUMNS
) -> ScreenedCohorts:
    """Validate ``(filename, name, url, condition_sql)`` rows and convert them to cohorts.

    ``filename`` becomes the cohort id. Filters may reference the fact table's ``columns``. A
    missing or invalid filter is logged and rejected without affecting the others.
    """
    rows = definitions.take(MAX_DEFINITIONS + 1)
    if len(rows) > MAX_DEFINITIONS:
        raise ValueError(
            f"More than {MAX_DEFINITIONS} cohorts must be given as code lists instead"
        )
    probe_values = [
        "text" if _column_fragment(n).form == "X''" else "1e30" for n in columns
    ]
    probe_schema = ", ".join(f"{name} string" for name in columns)
    probe_df = create_local_dataframe(
        definitions.sparkSession, [probe_values], probe_schema
    )
    result = ScreenedCohorts([], {})
    for row in rows:
        try:
            condition = _to_spark_sql(row.condition_sql, columns, probe_df)
        except ValueError as error:
            log.warning("Cohort %s is rejected: %s", row.filename, error)
            result.rejected[row.filename] = str(error)
        else:
            title, url = row.name or row.filename, row.url or ""
            result.accepted.append(
                Cohort(row.filename, title, url, condition=condition)
            )
    return result
