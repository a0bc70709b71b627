"""Explicit schemas for the input tables and the main persisted tables.

Types are never inferred: drug codes are strings with leading zeros, and amounts are decimals so
that their sums do not depend on row order.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 5)
AMOUNT_TOTAL = DecimalType(28, 5)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


RAW = build_schema(
    month=DATE,
    regional_office_code=TEXT,
    pco_code=TEXT,
    practice_code=TEXT,
    bnf_code=TEXT,
    bnf_chapter_plus_code=TEXT,
    bnf_description=TEXT,
    items=LONG,
    nic=AMOUNT,
    actual_cost=AMOUNT,
    total_quantity=AMOUNT,
    received_at=TIMESTAMP_NTZ,
)

INPUT_TABLES = {
    "epd_raw": RAW,
    "epd_reissues": build_schema(*RAW, issue_no=INT),
    "epd_files": build_schema(
        file_id=LONG, file_name=TEXT, url=TEXT, header=TEXT, landed_at=TIMESTAMP_NTZ
    ),
    "epd_lines": build_schema(line_id=LONG, file_id=LONG, line=TEXT),
    "population_estimates": build_schema(
        cdid=LONG,
        scpop=LONG,
        gbpop=LONG,
        enpop=LONG,
        ukpop=LONG,
        ewpop=LONG,
        nipop=LONG,
        wapop=LONG,
    ),
    "population_lines": build_schema(file_name=TEXT, line_no=LONG, line=TEXT),
    "cohort_defs": build_schema(filename=TEXT, name=TEXT, url=TEXT, condition_sql=TEXT),
    "cohort_codes": build_schema(cohort=TEXT, code_prefix=TEXT, is_exclusion=BOOLEAN),
    "form_labels": build_schema(
        label_id=LONG, bnf_description=TEXT, oral_liquid=BOOLEAN, holdout=BOOLEAN
    ),
    "area_population": build_schema(pco_code=TEXT, year=INT, residents=LONG),
    "strep_a_cases": build_schema(pco_code=TEXT, month=DATE, cases=LONG),
}

EXTRACT_ROWS = build_schema(
    file_name=TEXT,
    month=DATE,
    practice_code=TEXT,
    bnf_code=TEXT,
    bnf_chapter_plus_code=TEXT,
    bnf_description=TEXT,
    items=LONG,
    nic=AMOUNT,
    actual_cost=AMOUNT,
    total_quantity=AMOUNT,
)
DRUG = build_schema(
    bnf_code=TEXT,
    bnf_chapter=TEXT,
    bnf_chapter_code=TEXT,
    bnf_section_code=TEXT,
    bnf_subsection_code=TEXT,
    bnf_name=TEXT,
)
PRACTICE_LEVEL = build_schema(
    *build_schema(month=DATE, month_key=TEXT, practice_code=TEXT),
    *DRUG,
    items=LONG,
    net_cost=AMOUNT,
    actual_cost=AMOUNT,
    quantity=AMOUNT,
)
MONTHLY = build_schema(
    *DRUG,
    items=LONG,
    net_cost=AMOUNT_TOTAL,
    actual_cost=AMOUNT_TOTAL,
    quantity=AMOUNT_TOTAL,
    month=DATE,
)
QUARANTINE = build_schema(
    month=DATE, path=TEXT, line=TEXT, reason=TEXT, copies=LONG, year=INT
)
POPULATION = build_schema(year=INT, population=LONG)
FACTS = build_schema(*MONTHLY, *POPULATION)
SERIES = build_schema(cohort=TEXT, date=DATE, items=LONG, items_per_1000=DOUBLE)
