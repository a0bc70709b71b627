"""Column expressions for the British National Formulary (BNF) drug hierarchy and dosage forms."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, substring

from rxtrends.functions.text import ascii_upper, contains_pattern, is_full_match

# Length of the drug code prefix that identifies each level of the hierarchy.
LEVEL_WIDTHS = {"all": 0, "chapter": 2, "section": 4, "subsection": 6, "chemical": 9}

# A presentation code has 15 characters, or 11 for an appliance.
VALID_CODE_PATTERN = "[A-Z0-9]{15}|[A-Z0-9]{11}"

ANTIBACTERIAL_SECTION = "0501"

# Phenoxymethylpenicillin, clarithromycin and erythromycin: the chemicals whose prescribing
# threshold was lowered by the temporary Strep A guidance of winter 2022/23.
STREP_A_CHEMICALS = ("0501011P0", "0501050B0", "0501050C0")

# Patterns that classify a description as liquid or solid; solid takes precedence. Both are
# case-sensitive, and spaces are significant. "[0-9].ml" matches "10ml" and "5 ml" but not "/5ml".
LIQUID_PATTERN = " susp |suspension|drop|solution| soln |[0-9].ml"
SOLID_PATTERN = " cap | tab | capsule|tablet"


def code_at_level(level: str, code: Column | str = "bnf_code") -> Column:
    """Return the drug code prefix for ``level``, preserving case. Shorter codes are unchanged."""
    return substring(code, 1, LEVEL_WIDTHS[level])


def extract_chemical_code(code: Column | str = "bnf_code") -> Column:
    """Return the chemical code, uppercased because some extracts contain lowercase codes."""
    return ascii_upper(code_at_level("chemical", code))


def explode_ancestors(chemical: Column | str, levels: Iterable[str]) -> Column:
    """Explode a chemical code into one ``(level, code)`` row per ancestor level in ``levels``."""
    ancestors = [
        struct(lit(level).alias("level"), code_at_level(level, chemical).alias("code"))
        for level in levels
    ]
    return inline(array(ancestors))


def is_valid_code(code: Column | str = "bnf_code") -> Column:
    """Check whether a drug code is complete and uppercase. Returns false for null."""
    return isnotnull(code) & is_full_match(code, VALID_CODE_PATTERN)


def is_antibacterial() -> Column:
    """Check whether ``bnf_code`` is in the antibacterial section. Supports Parquet predicate pushdown."""
    return col("bnf_code").startswith(ANTIBACTERIAL_SECTION)


def is_liquid(
    description: Column | str = "bnf_name",
    liquid: str = LIQUID_PATTERN,
    solid: str = SOLID_PATTERN,
) -> Column:
    """Check whether a description matches ``liquid`` but not ``solid``. Returns null for null."""
    return contains_pattern(description, liquid) & ~contains_pattern(description, solid)
