"""Synthetic edge-case rows for every input table, including intentionally malformed records."""

import math
from datetime import datetime, timedelta

from blotter.sources.tables import COLUMN_TYPES, OFFENCES
from tests.support import BOM, NBSP

NAMES = (
    None,
    "",
    " \t",
    NBSP,
    "Alpha",
    "ALPHA",
    f"\x01 alpha{NBSP}",
    "\N{EM SPACE}Alpha\N{IDEOGRAPHIC SPACE}",
    "Al  pha",
    "Älphä",
    'Quote "Q", Inc',
    "Two\nlines",
    "NULL",
    "\N{MATHEMATICAL BOLD CAPITAL A}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    " total\t",
    "TOTAL (NATIONWIDE)",
)
TOTALS = (
    None,
    "",
    " ",
    "NULL",
    "NaN",
    "Infinity",
    "1e999",
    "1,234",
    "87*",
    "12d",
    "0x1p3",
    "\N{ARABIC-INDIC DIGIT ONE}",
    f"{NBSP}12",
    "-1",
    "0",
    "\t12\n",
    "012",
    "+12.",
    ".5",
    "1.2E+03",
    "4000000000",
)
INVALID_YEARS = (None, "", "2014.0", "FY2014", "99999999999")
YEARS = (*INVALID_YEARS, "1999", "2041", "-5", " 2014 ", "+2013", "2003")

NOON = datetime(2015, 3, 29, 12)


def offences(cases):
    return dict.fromkeys(OFFENCES, cases)


def generate_early_rows():
    series = {
        ("Beta", "Flat"): dict.fromkeys(range(2001, 2013), 7),
        ("Beta", "Gaps"): {2001: 10, 2004: 0, 2005: 3, 2011: 50},
        ("Beta", "Spike"): {2001: 10, 2002: 12, 2003: 11, 2004: 900, 2005: 9, 2006: 13},
        ("Zero", "Nothing"): dict.fromkeys(range(2008, 2013), 0),
        ("Polar", "Cap"): {2012: 5},
        ("Adrift", "Nowhere"): {2012: 5},
        **{("Tied", f"District {n}"): {2012: 40} for n in range(12)},
    }
    for (state, district), totals in series.items():
        for year, total in totals.items():
            row = {"state_ut": state, "district": district, "year": year}
            yield {**row, "total_ipc_crimes": str(total), **offences(total // 10)}
    max_int_row = {
        "state_ut": "Beta",
        "district": "Huge",
        "year": 2002,
        "total_ipc_crimes": "1",
    }
    yield {**max_int_row, **offences(2**31 - 1)}


def generate_late_rows():
    def make_row(state="Alpha", district="North", year="2014", total="30"):
        key_fields = {"states_uts": state, "district": district, "year": year}
        return {**key_fields, "total_cognizable_ipc_crimes": total, **offences(3)}

    yield from (make_row(state=name) for name in NAMES)
    yield from (make_row(district=name) for name in NAMES)
    yield from (make_row(total=total) for total in TOTALS)
    yield from (make_row(year=year) for year in YEARS)
    yield make_row(state="Only subtotal", district="Total")
    yield make_row(state="Only junk", total="n/a")
    yield make_row(state="Negative", total="-2.5")
    yield {}


def files():
    header = "STATE/UT,DISTRICT,YEAR,TOTAL IPC CRIMES"
    contents = (
        "",
        BOM,
        " \r\n\t\n",
        header,
        f"{BOM}\n \n{header}\r\nA,B,2013,5\r\n\r\nA,B,2013,5\r\nA,B\r\nA,B,x, 7 ,surplus",
        f'{header}\n"A ""1"", B","",2013.0,"1,234"\n" A ",NULL,+2013,"12"\n,,,\n,,, \n,,,.5\n',
        f'{header}\nA,"{"long, " * 4000}",2013,1\n',
        "state,STATE/UT,total_ipc_crimes\nA,A,1\n",
        "Year,YEAR\n2013,2013\n",
        "State,year ,Other IPC crimes,other_ipc_crimes,total_ipc_crimes\nA,2013,1,2,3\n",
        ",,\n1,3000000000,99999999999999999999\nNULL, NULL ,1e999\n",
        "total_ipc_crimes\n1\nNaN\n-2147483648\n",
    )
    for index, content in enumerate(contents):
        yield {
            "file_id": -index - 1,
            "file_name": f"odd/{index}.csv",
            "content": content,
        }
    single_row_csv = f"{header}\nA,B,2013,1\n"
    yield {"file_id": 9001, "file_name": "tied.csv", "content": single_row_csv}
    yield {
        "file_id": 9002,
        "file_name": "tied.csv",
        "content": single_row_csv + "A,C,2013,2\n",
    }
    yield {"file_id": 9003, "file_name": "TIED.csv", "content": single_row_csv}
    yield {"file_id": 9005, "file_name": "emptied.csv", "content": single_row_csv}
    later = NOON + timedelta(microseconds=1)
    yield {
        "file_id": 9004,
        "file_name": "emptied.csv",
        "content": "",
        "received_at": later,
    }


def returns():
    day = timedelta(days=1)
    filings = (
        ("Beta", "Flat", 2001, 14, NOON),
        ("beta ", f"{NBSP}FLAT", 2001, 3, NOON),
        ("Beta", "Flat", 2002, None, NOON),
        ("Beta", "Flat", 2002, 8, NOON - day),
        ("Beta", "Flat", 2003, 70, None),
        ("Beta", "Gaps", 2001, 5, NOON - day - timedelta(microseconds=1)),
        ("Beta", "Gaps", 2004, 100, NOON),
        ("Beta", "Total", 2041, -4, NOON),
        ("Gone", "Gone", 2014, 6, NOON - 40 * day),
        ("Gone", "Gone", 2014, None, NOON),
        (None, "Flat", 2001, 1, NOON),
        ("Beta", " ", 2001, 1, NOON),
        ("Beta", "Flat", None, 2**40, datetime(2015, 3, 28, 23, 59, 59)),
    )
    for return_id, filing in enumerate(filings, start=900_000):
        row = dict(
            zip(("state", "district", "year", "total_ipc_crimes", "filed_at"), filing)
        )
        yield from [{**row, "return_id": return_id, "received_at": NOON}] * 3


def places(table, name_column):
    measures = [
        column for column in COLUMN_TYPES[table] if column not in (name_column, "year")
    ]
    defaults = dict.fromkeys(measures, 1)
    double_columns = [
        column for column in measures if COLUMN_TYPES[table][column] == "double"
    ]
    yield from ({name_column: name, **defaults} for name in NAMES)
    yield {name_column: "Alpha", "year": 1999, **defaults}
    yield {name_column: "Alpha", **defaults, measures[-1]: 2}
    yield {name_column: f"Only in {table}", **dict.fromkeys(measures, 2**31 - 1)}
    yield {name_column: "Zero", **dict.fromkeys(measures, 0)}
    yield {name_column: "Blank"}
    for non_finite in (math.nan, math.nan, math.inf):
        yield {
            name_column: "Broken",
            **defaults,
            **dict.fromkeys(double_columns, non_finite),
        }


def firearms():
    counts = (
        (5, "2", "3"),
        (5, "2", "3"),
        (5, " 2", "3"),
        (5, "NULL", "3"),
        (5, "5", None),
        (5, "NULL", "6"),
        (5, "2.0", ""),
        (5, "3", "3"),
        (None, "1", "1"),
        (1, "2147483647", "2147483647"),
        (2**31 - 1, "-5", "2147483648"),
    )
    columns = list(COLUMN_TYPES["firearm_murders"])
    yield from (dict(zip(columns, ("Beta", 2004, *row))) for row in counts)
    yield from (dict(zip(columns, (name, 2003, 1, "1", "0"))) for name in NAMES)
    yield from (
        dict(zip(columns, ("Zero", year, 2, "1", "1"))) for year in (None, 1999, 2009)
    )


EDGE_CASE_ROWS = {
    "district_crimes_2001_2012": list(generate_early_rows()),
    "district_crimes_2013": [
        {"state_ut": "Beta", "district": "Flat", "year": 2013, "total_ipc_crimes": 7},
        {"state_ut": "BETA", "district": "Flat", "year": 2005, "total_ipc_crimes": 9},
        {},
    ],
    "district_crimes_2014": list(generate_late_rows()),
    "extract_files": [{"received_at": NOON, **file} for file in files()],
    "district_returns": list(returns()),
    "state_coords": [
        {"state_key": "ALPHA", "lat": -0.1, "lon": 180.0},
        {"state_key": "BETA", "lat": -0.1, "lon": -180.0},
        {"state_key": "TIED", "lat": -0.1, "lon": -180.0},
        {"state_key": "POLAR", "lat": 90.0, "lon": 12.0},
        {"state_key": "ZERO", "lat": 89.9, "lon": -168.0},
        {"state_key": "ADRIFT", "lat": 91.0, "lon": 0.0},
        {"state_key": "NEGATIVE", "lat": 0.0, "lon": 0.0},
    ],
    "place_crimes_2013": list(places("place_crimes_2013", "state_ut")),
    "place_crimes_2014": list(places("place_crimes_2014", "states_uts")),
    "firearm_murders": list(firearms()),
}
