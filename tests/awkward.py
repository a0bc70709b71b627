"""Generate small input tables made up mostly of edge cases.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from rxtrends import schemas
from rxtrends.functions.months import month_range
from tests.support import month, raw_row, write_parquet

PRACTICES = [
    *["Y01"] * 3,
    *["Y02", "Y03", "Y04", "Y05", "Y06", "y01", "Y998 ", "Y9981", "Y998", "", None],
]
CODES = [
    *["0501013B0AAABAB", "0501011P0AAAFAF", "0212000B0AAAAAA"] * 6,
    *["0501013b0aaabab", "0501013B0BBAAAA", "0501050B0AAAAAA", "0501050c0aaaaaa"] * 2,
    *[
        "0501030I0AAAAAA",
        "0501030ı0AAAAAA",
        "0502010B0AAAAAA",
        "0503021ß0AAAAAA",
        "21010000101",
    ],
    *[
        " 0501013B0AAABAB",
        "0501013B0AAABAB ",
        "0501013B0AAABAB\n",
        "0501",
        "050",
        "0",
        "",
        None,
    ],
    *[f"04{section:02d}010A0AAAAAA" for section in range(1, 14)],
]
NAMES = [
    *["Alpha 125mg/5ml oral suspension", "Alpha 250mg capsules"] * 3,
    *[
        "ALPHA 250MG CAPSULES",
        "Alpha 250mg capsules ",
        "Beta susp sf",
        "Beta 10ml vials",
    ],
    *[
        "Gamma tablets for solution",
        "Gamma Oral Solution",
        "Delta 5\N{LINE SEPARATOR}ml",
    ],
    *[
        'Crème, 2" tube',
        'CRÈME, 2" TUBE',
        "back\\slash drops",
        "Épsilon 2.5ml",
        " ",
        "",
        None,
    ],
]
ITEMS = [1, 1, 2, 3, 5, 8, 20, 40, 90, 0, -3, -60, None]

REQUIRED_HEADER = (
    "PRACTICE_CODE,BNF_CODE,BNF_CHAPTER_PLUS_CODE,BNF_DESCRIPTION,ITEMS,NIC,ACTUAL_COST"
)
HEADERS = [
    f"{REQUIRED_HEADER},TOTAL_QUANTITY",
    f"total_quantity,year_month,{REQUIRED_HEADER.lower()},",
    ",".join(
        f'"{name}"'
        for name in [
            "NOTE, FREE TEXT",
            "TOTAL_QUANTITY",
            *REQUIRED_HEADER.split(",")[::-1],
        ]
    ),
]
EDGE_CASE_NUMBERS = [
    *["1.5", "1e3", " 1", "+1", "1.", ".5", "1.123456", '"1,000"'],
    *["\N{ARABIC-INDIC DIGIT ONE}", "9" * 19, "-", '""'],
]

CONDITIONS = [
    """bnf_section_code = '0501'
       AND NOT (bnf_code like '0501011p0%%' or bnf_code LIKE '_________BB%')""",
    "bnf_chapter_code = '04' OR bnf_chapter_code = '05' AND bnf_name LIKE '%oral%'",
    "NOT bnf_name regexp ' tab |tablet'",
    "bnf_name NOT LIKE '%crème%'",
    "bnf_name REGEXP '(\\d.)ml' and BNF_CODE <> ''",
    "bnf_name like '%\\%'",
    "bnf_name = 'it''s like ''a%''' OR bnf_subsection_code IN ('050101', '0501')",
    "bnf_code like '0501030i0%'",
    "bnf_name regexp 'capsules$'",
    "bnf_chapter_code = 21",
    "bnf_code LIKE ('0501%') AND bnf_name NOT REGEXP ( 'susp' )",
    "upper(bnf_name) = 'CRèME, 2\" TUBE' OR LOWER(substr(bnf_name, 1, 2)) = 'Ép'",
    "bnf_code LIKE '0501013B0AAAB_B' ESCAPE 'A' OR bnf_name LIKE '%!,_2%' ESCAPE '!'",
    "instr(replace(coalesce(bnf_name, 'none'), 'l', ''), 'Apha') = 1 AND length(bnf_code) > 15",
    "rtrim(bnf_code) || '.' LIKE '%B.'",
    "bnf_section_code = '9901'",
    "bnf_chapter_code = = '05' AND (",
    "bnf_code = 'x') OR (bnf_code <> 'x'",
    "bnf_chapter_code = '99' AND bnf_name regexp '('",
    "no_such_column = '05'",
    " ",
    None,
]


def _random_amount(rng):
    typical_amounts = (Decimal(rng.randrange(1, 10**7)) / 10**5 for _ in range(9))
    return rng.choice([None, 0, -1, *typical_amounts])


def _random_chained_name(rng, code):
    """Return a name for a chapter 04 code, else None. Adjacent codes may share one, forming chains."""
    if code and code.startswith("04"):
        return f"Product {rng.randrange(2) + int(code[2:4]) * 4 // 3}"
    return None


def _rows(rng, period, count, **overrides):
    landed_at = datetime.combine(period, time(23, 58)) + timedelta(days=50)
    delays = [
        timedelta(seconds=s) for s in (0, 0, 0.000001, 30, 150, 14 * 86400, 400 * 86400)
    ]
    rows = []
    for _ in range(count):
        code = rng.choice(CODES)
        chained_name = _random_chained_name(rng, code)
        values = {
            "regional_office_code": rng.choice(["RG1", "RG2", None]),
            "pco_code": rng.choice(["Q01", "Q01", "Q02", "", None]),
            "practice_code": rng.choice(PRACTICES),
            "bnf_code": code,
            "bnf_chapter_plus_code": rng.choice(["Label", "Label", "LABEL", None]),
            "bnf_description": chained_name or rng.choice(NAMES),
            "items": rng.choice(ITEMS),
            "nic": _random_amount(rng),
            "actual_cost": _random_amount(rng),
            "total_quantity": _random_amount(rng),
            "received_at": landed_at + rng.choice(delays),
        }
        rows += [raw_row(period, **values | overrides)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_late_launch_rows():
    """Build rows for a chemical launched in 2019, with practices opening and closing around then."""
    prescriptions = [
        ("2019-03", "Y01"),
        ("2019-03", "brief"),
        ("2019-04", "brief"),
        ("2019-04", "Y02"),
    ]
    prescriptions += [("2019-05", "opens late"), ("2019-05", "Y01"), ("2024-03", "Y03")]
    prescriptions += [
        (period, "Y01") for period in month_range(month("2019-06"), month("2021-03"))
    ]
    return [
        raw_row(period, practice_code=code, bnf_code="0601023x0AAAAAA")
        for period, code in prescriptions
    ]


def _make_raw_rows(rng):
    overrides = {
        month("2016-05"): {"practice_code": "Y998"},
        month("2017-03"): {"items": None, "actual_cost": None},
        month("2018-08"): {"bnf_code": None},
        month("2021-04"): {"items": -2},
    }
    months = set(month_range(month("2013-11"), month("2024-03"))) - {month("2023-07")}
    rows = [
        row for m in sorted(months) for row in _rows(rng, m, 30, **overrides.get(m, {}))
    ]
    rows.append(
        raw_row("2022-12", items=10**12, nic="9999999999999.99999", actual_cost=10**12)
    )
    rows += _make_late_launch_rows()
    rng.shuffle(rows)
    return rows


def _make_reissue_rows(rng):
    issues = [
        ("2015-06", 2),
        ("2016-05", 3),
        ("2018-02", 7),
        ("2018-02", 2),
        ("2023-07", 3),
    ]
    rows = [
        row
        for period, issue_no in issues
        for row in _rows(rng, month(period), 25, issue_no=issue_no)
    ]
    for period, issue_no in [
        ("2018-02", 4),
        ("2020-04", 2),
        ("2023-07", 2),
        ("2024-05", 5),
    ]:
        rows += _rows(rng, month(period), 3, issue_no=issue_no, practice_code=None)
    return rows


def _quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"'


def _make_csv_line(rng, header, row):
    columns = header.replace(", ", " ").replace('"', "").lower().split(",")
    values = [
        "" if row.get(name) is None else str(row[name]).replace("\n", "")
        for name in columns
    ]
    fields = [
        (
            _quote_csv_field(value)
            if set(value) & set(',"') or rng.random() < 0.2
            else value
        )
        for value in values
    ]
    if rng.random() < 0.2:
        fields[columns.index(rng.choice(["items", "actual_cost"]))] = rng.choice(
            EDGE_CASE_NUMBERS
        )
    line = ",".join(fields)
    offset = rng.randrange(len(line))
    unbalanced_quote_line = f'{line[:offset]}"{line[offset:]}'
    malformed_lines = [
        line[:offset],
        f"{line},",
        unbalanced_quote_line,
        f'{line},"open',
        header,
        "",
        " ",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.25 else line


def _deliveries(rng):
    names = [
        f"EPD_{period}"
        for period in (201312, 201401, 201402, 201912, 202001, 202211, 202302)
    ]
    names += [
        "EPD_201505",
        "EPD_201505",
        "EPD_202401",
        "EPD_202213",
        "epd_202211",
        "EPD_202211 ",
    ]
    file_specs = [(name, HEADERS[i % 3], 60) for i, name in enumerate(names)]
    file_specs += [("EPD_201606", HEADERS[0], 0), ("EPD_202106", HEADERS[1], 0)]
    file_specs += [("EPD_201707", REQUIRED_HEADER.replace("NIC", "COST"), 20)]
    file_specs += [("EPD_201808", HEADERS[2], 20), ("EPD_201808", REQUIRED_HEADER, 20)]
    files, lines = [], []
    for file_id, (name, header, count) in enumerate(file_specs):
        landed_at = datetime(2024, 1, 1) - timedelta(days=100 * (file_id // 2))
        files.append(
            {
                "file_id": file_id,
                "file_name": name,
                "header": header,
                "landed_at": landed_at,
            }
        )
        for row in _rows(rng, date(2020, 1, 1), count):
            line = _make_csv_line(rng, header, row)
            lines.append({"line_id": len(lines), "file_id": file_id, "line": line})
    return files, lines


def _make_population_lines():
    preamble = [
        '"Title"',
        None,
        '"1999","1"',
        '"Unit",""',
        "",
        '"Next","a ""b"", c"',
        '"2015","7"',
    ]
    releases = {
        "pop.csv": [
            '"CDID","ENPOP",scpop',
            *(
                f'"{year}","{50_000_000 + year}",12'
                for year in (2013, 2014, 2015, 2016, 2018)
            ),
            *["2017,,5", "2019,0", "2020,77,x", "2021,-5,1", "21,9,9", "Total,1,2", ""],
        ],
        "pop_next.csv": [
            "ukpop,enpop,cdid",
            *[
                "1,50002014,2014",
                "1,60,2015",
                "1,61,2015",
                "1,0,2015",
                "1,,2016",
                "1,70,2022",
            ],
            *["1,56550138,2023", '1,"80","2024"', "1,90,2030", "1,55,2017", "1,5,0"],
        ],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": header if line is None else line,
        }
        for name, (header, *data_lines) in releases.items()
        for line_no, line in enumerate(preamble + data_lines, start=1)
    ]


def _make_code_lists():
    code_lists = {
        "wide": ["05", "0501", "05", "-0501013b0"],
        "Wide": ["0"],
        "narrow": ["0501013B0AAABAB", "0501030i0", None, ""],
        "nothing": ["99", "0501013B0AAABABXX"],
        "only exclusions": ["-05"],
        "cancelled": ["0502", "-05"],
        "été": ["04", "0212", "-0401", " 05", "-"],
    }
    return [
        {
            "cohort": cohort,
            "code_prefix": entry and entry.removeprefix("-"),
            "is_exclusion": bool(entry) and entry.startswith("-"),
        }
        for cohort, entries in code_lists.items()
        for entry in entries
    ]


def make_edge_case_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _deliveries(rng)
    years = [year for year in range(2013, 2023) if year != 2017]
    return {
        "epd_raw": _make_raw_rows(rng),
        "epd_reissues": _make_reissue_rows(rng),
        "epd_files": files,
        "epd_lines": lines,
        "population_estimates": [
            {"cdid": year, "enpop": 50_000_000 + year} for year in years
        ],
        "population_lines": _make_population_lines(),
        "cohort_defs": [
            {"filename": f"study-{i}.csv", "condition_sql": condition}
            for i, condition in enumerate(CONDITIONS)
        ],
        "cohort_codes": _make_code_lists(),
        "form_labels": [
            {
                "label_id": i,
                "bnf_description": name,
                "oral_liquid": None if i % 7 == 0 else "susp" in (name or ""),
                "holdout": i % 5 == 0,
            }
            for i, name in enumerate(NAMES * 2)
        ],
        "area_population": [
            {
                "pco_code": area,
                "year": year,
                "residents": rng.choice([None, 0, 900, 12_000]),
            }
            for area in ("Q01", "", "unheard of")
            for year in years
        ],
        "strep_a_cases": [
            {"pco_code": area, "month": period, "cases": rng.choice([None, 0, 3, 40])}
            for area in ("Q01", "Q02", "unheard of")
            for period in month_range(month("2015-01"), month("2023-12"))
        ],
    }


def write_tables(folder, tables):
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, schemas.INPUT_TABLES[name])
