"""Cohorts: named, overlapping groups of drugs whose prescribing is tracked over time."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from rxtrends.functions.bnf import LIQUID_PATTERN, SOLID_PATTERN, STREP_A_CHEMICALS
from rxtrends.functions.text import UNIX_LINES, sql_literal

# (id prefix, title suffix) pairs applied to a parent cohort to name a derived cohort.
_WITHOUT_STREP_A = (
    "exsa_",
    " (Excl Strep A: Phenoxymethylpenicillin, Clarithromycin, Erythromycin)",
)
_ONLY_LIQUID = "lqd_", " Only liquid."


@dataclass(frozen=True)
class Cohort:
    """A group of drugs that match all of the given filters.

    Attributes:
        id: Identifier for the cohort's stored series, view and exported file.
        title: Display name.
        url: Link to published figures for comparison, if any.
        prefix: Required drug code prefix, in uppercase. Matched case-insensitively.
        excluded_prefixes: Drug code prefixes to exclude, with the same case rules as ``prefix``.
        liquid_only: Whether the description must indicate a liquid form.
        condition: A Spark SQL predicate over ``bnf_code``, ``bnf_name`` and the hierarchy codes,
            or over any column if the series is computed from the fact table.
        parent: The id of a cohort that contains this one.
    """

    id: str
    title: str
    url: str = ""
    prefix: str = ""
    excluded_prefixes: tuple[str, ...] = ()
    liquid_only: bool = False
    condition: str | None = None
    parent: str | None = None

    def __post_init__(self) -> None:
        for prefix in (self.prefix, *self.excluded_prefixes):
            if not re.fullmatch("[0-9A-Z]*", prefix):
                raise ValueError(
                    f"Code prefix {prefix!r} is not made of digits and capitals"
                )

    def without_strep_a(self) -> "Cohort":
        """Derive a cohort excluding Strep A chemicals in all months, so years stay comparable."""
        excluded = self.excluded_prefixes + STREP_A_CHEMICALS
        return replace(self._child(*_WITHOUT_STREP_A), excluded_prefixes=excluded)

    def only_liquid(self) -> "Cohort":
        """Derive a cohort limited to liquid forms, which are mostly prescribed to children."""
        return replace(self._child(*_ONLY_LIQUID), liquid_only=True)

    def _child(self, prefix: str, suffix: str) -> "Cohort":
        return replace(
            self, id=prefix + self.id, title=self.title + suffix, url="", parent=self.id
        )

    @property
    def leading_digits(self) -> str:
        """The leading digits of ``prefix``, which can be matched without case normalisation."""
        return re.match("[0-9]*", self.prefix).group()

    @property
    def tests(self) -> list[str]:
        """The cohort's filters as Spark SQL predicates. ``(?i)`` ignores ASCII case only."""
        predicates = []
        if self.leading_digits:
            predicates.append(f"bnf_code LIKE '{self.leading_digits}%'")
        if self.prefix != self.leading_digits:
            predicates.append(f"bnf_code RLIKE '(?i)^{self.prefix}'")
        if self.excluded_prefixes:
            predicates.append(
                f"bnf_code NOT RLIKE '(?i)^({'|'.join(self.excluded_prefixes)})'"
            )
        if self.liquid_only:
            predicates.append(f"bnf_name RLIKE '{UNIX_LINES}{LIQUID_PATTERN}'")
            predicates.append(f"bnf_name NOT RLIKE '{SOLID_PATTERN}'")
        if self.condition:
            predicates.append(f"({self.condition})")
        return predicates or ["TRUE"]

    @property
    def filter_text(self) -> str:
        """The combined filter as Spark SQL, for display beside a chart or use in a query."""
        return " AND ".join(self.tests)

    def predicate(self) -> Column:
        """Return a boolean column indicating whether a row belongs to the cohort."""
        return expr(self.filter_text)


def _build_published_cohort(
    prefix: str, title: str, page_type: str, parent: Cohort | None = None
) -> Cohort:
    url = f"https://openprescribing.net/{page_type}/{prefix}/"
    return Cohort(
        f"spending-{prefix}", title, url, prefix, parent=parent.id if parent else None
    )


# The five tracked BNF categories: code prefix, title and OpenPrescribing page type.
INFECTIONS = _build_published_cohort("05", "5: Infections", "bnf")
ANTIBACTERIALS = _build_published_cohort(
    "0501", "5.1: Antibacterial drugs", "bnf", INFECTIONS
)
PENICILLINS = _build_published_cohort(
    "050101", "5.1.1: Penicillins", "bnf", ANTIBACTERIALS
)
AMOXICILLIN = _build_published_cohort(
    "0501013B0", "Amoxicillin (0501013B0)", "chemical", PENICILLINS
)
ANTIFUNGALS = _build_published_cohort(
    "0502", "5.2: Antifungal drugs", "bnf", INFECTIONS
)

BASE_COHORTS = (INFECTIONS, ANTIBACTERIALS, PENICILLINS, AMOXICILLIN, ANTIFUNGALS)
WITHOUT_STREP_A = tuple(
    c.without_strep_a() for c in (INFECTIONS, ANTIBACTERIALS, PENICILLINS)
)
ALL_FORMS = WITHOUT_STREP_A + BASE_COHORTS
LIQUID_ONLY = tuple(cohort.only_liquid() for cohort in ALL_FORMS)
STANDARD_COHORTS = ALL_FORMS + LIQUID_ONLY


def get_unique_cohort_ids(cohorts: Sequence[Cohort]) -> list[str]:
    """Return the cohort ids. Raise on duplicates, whose totals would be summed together."""
    ids = [cohort.id for cohort in cohorts]
    if len(set(ids)) < len(ids):
        raise ValueError(
            f"Cohort ids repeat: {sorted({i for i in ids if ids.count(i) > 1})}"
        )
    return ids


def build_pushdown_filter(cohorts: Sequence[Cohort]) -> Column:
    """Build a cheap prefilter that keeps all cohort rows and can be pushed down to Parquet."""
    prefixes = {cohort.leading_digits for cohort in cohorts}
    if "" in prefixes:
        return lit(True)
    root_prefixes = sorted(
        p for p in prefixes if not p.startswith(tuple(prefixes - {p}))
    )
    return expr(
        " OR ".join(f"bnf_code LIKE '{prefix}%'" for prefix in root_prefixes) or "FALSE"
    )


def tag_cohorts(
    df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Explode each row into one row per matching cohort, adding a leading ``cohort`` column.

    Runs in a single pass with no shuffle, and evaluates shared predicates only once. Predicate
    results are stored in one array column: with separate columns, the optimiser would infer a
    constraint from the filter below for every subset of them.
    """
    predicates = dict.fromkeys(pred for cohort in cohorts for pred in cohort.tests)
    result_refs = {pred: f"_outcomes[{index}]" for index, pred in enumerate(predicates)}
    tag_exprs = [
        f"if({' AND '.join(result_refs[pred] for pred in cohort.tests)}, {sql_literal(tag)}, NULL)"
        for cohort, tag in zip(cohorts, get_unique_cohort_ids(cohorts), strict=True)
    ]
    return (
        df.where(build_pushdown_filter(cohorts))
        .withColumn("_outcomes", _array_of(predicates))
        .select(
            explode(_array_of(tag_exprs).cast("array<string>")).alias("cohort"), "*"
        )
        .where(col("cohort").isNotNull())
        .drop("_outcomes")
    )


def filter_cohort_totals(totals: DataFrame, cohort: Cohort) -> DataFrame:
    """Filter aggregated rows to those that belong to ``cohort``.

    A plain filter is equivalent, but Spark would push it down and pattern-match every raw row.
    """
    return tag_cohorts(totals, [cohort]).drop("cohort")


def _array_of(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")
