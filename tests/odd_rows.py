"""Small source tables of edge cases: nulls, ties, duplicates and boundary values.

All data, including the names and the malformed lines, is synthetic. Values are sampled from
short lists so that keys collide and any combination can occur.
"""

import random
from datetime import date, datetime, timedelta

from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_FEED,
)

IDS = [None, -1, 2**40, *range(1, 25)]
CUSTOMER_NUMBERS = ["", "k1", " K2", "K3 ", *(f"K{number}" for number in range(1, 25))]
NAMES = [
    None,
    "",
    " ",
    "Ada",
    " ada ",
    "Ada\t",
    " Åsa",
    'O"Neil, Jr',
    "😀",
    "～",
    "x" * 80,
]
CREATE_DATES = [None, date(2020, 1, 1), date(2024, 2, 29)]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1925, 6, 1),
    date(1984, 2, 29),
    date(1990, 1, 1),
]
BIRTH_DATES += [date(2025, 6, 1), date(2026, 1, 1), date(2026, 1, 2)]
PRODUCT_KEYS = [
    None,
    "AB-CD",
    "AB-CD-P1",
    "AB_CD-P1",
    "AB-CD-P2",
    "XY-ZZ-P2",
    "XY-ZZ-P3",
]
PRODUCT_KEYS += ["NO-NE-P4", "AB-CD-P44", "AB-CD-UNSOLD"]
SALES_PRODUCT_KEYS = [
    None,
    "",
    "p1",
    "P1 ",
    "P",
    "P444",
    "UNLISTED",
    *["P1", "P2", "P3", "P4"] * 8,
]
START_TIMES = [
    datetime(2023, 3, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 8, 0, 0, 500),
]
START_TIMES += [datetime(2024, 3, 10, 2, 30), datetime(2025, 2, 1), None]
BAD_DATES = [None, 0, -2024011, 1234, 202401011, 20230229, 20241301, 20240100, 20500102]
GOOD_DATES = [
    18991231,
    20230228,
    20240229,
    20240301,
    20240530,
    20241231,
    20250101,
    20250301,
]
GOOD_DATES += [20250630, 20250701, 20251105, 20260101, 20500101]
SALES_MEASURE_VALUES = [
    (20, 2, 10),
    (30, 3, 10),
    (12, 1, 12),
    (100, 1, 100),
    (3, 1, 3),
    (70000, 1, 70000),
] * 3
SALES_MEASURE_VALUES += [
    (None, 2, 10),
    (50, 2, 0),
    (-25, 2, -10),
    (25, 2, None),
    (-20, 2, -10),
    (-20, -2, 10),
]
SALES_MEASURE_VALUES += [
    (20, 0, None),
    (20, None, 10),
    (None, None, None),
    (1, 10**6, 10**6),
    (-(2**31), -1, 0),
]
# Change feed timestamps cover the hour skipped by daylight saving time and gaps of exactly a week.
CHANGE_TIMES = [
    datetime(2026, 3, 8, 2, 30) + timedelta(hours=offset)
    for offset in (-168, 0, 0.25, 168)
]

LINES_BY_FILE = {
    ("sales_1.csv", SALES): [
        "O1,P1,1,20260101,20260102,20260103,20,2,10\r",
        "O1,P1,1,20260101,20260102,20260103,20,2,10\r",
        ' O2 ,"P2",-0,007,,,-2147483648,2147483647,1',
        ",,,,,,,,",
    ],
    ("sales_2.csv", SALES): [
        None,
        "",
        "O1,P1,1,1,1,1,1,1",
        'O1,"P,1",1,1,1,1,1,1,1',
        "O1,P1,+1,1,1,1,1,1,x",
        "O1,P1,9223372036854775808,1,1,1,1,1,1",
        "O1,P1,9223372036854775807,2147483648,1,1,1,1,1",
        "O1,P1,1,1, 1,1,1,1,1",
        "O1,P1,1,1,1,1.0,1,1,1",
        "O1,P1,1,1,1,1,-,1,1",
        "O1,P1,1,1,1,1,1,١,1",
        "O1,P1,1,1,1,1,1,1,1\n",
        "O1,P1,1,1,1,1,1,1,1\r\r",
        "O9,P1,1,20260230,0,20260103,50,2,0",
    ],
    ("products.csv", PRODUCTS): [
        "7,AB-CD-P1,backdated,5,M ,2023-06-01,",
        "8,AB-CD-P1,same day,,r,2024-03-01 08:00:00,2020-01-01",
        "9,QQ-QQ-P9,new,5,T,2026-03-08 02:30:00,",
        "10,,no key,5,T,2026-01-01,",
        "11,AB-CD-P2,bad,5,T,2026-01-01 24:00:00,",
        "12,AB-CD-P2,bad,5,T,2026-01-01T10:00:00,",
        "13,AB-CD-P2,bad,5,T,,2026-01-01 10:00:60",
    ],
    ("people.csv", DEMOGRAPHICS): [
        "NASK1,2024-02-29,F",
        "K2,0001-01-01,",
        "K2,2023-02-29,F",
        "K2,0000-01-01,F",
        "K2,2024-1-5,F",
        "K2,2024-01-05 00:00:00,F",
        "CID,BDATE,GEN",
    ],
    ("places.csv", LOCATIONS): ["K-1, US ", ",\r"],
    ("header_only.csv", CUSTOMERS): [],
    ("stray.csv", "CRM_CUST_INFO"): ["1,K1,Ada,Berg,S,F,2026-01-01"],
    ("stray_header.csv", "other"): [],
}


def generate_edge_case_tables(seed=1):
    """Generate all nine source tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(count, *choices):
        rows = [tuple(rng.choice(values) for values in choices) for _ in range(count)]
        return rows + rng.sample(rows, count // 6)

    def make_customers(count, names=NAMES):
        statuses = [None, "S", " m ", "Married"]
        genders = [None, "f", " M", "?"]
        return sample_rows(
            count,
            IDS,
            CUSTOMER_NUMBERS,
            names,
            names[2:5],
            statuses,
            genders,
            CREATE_DATES,
        )

    def make_sales(count):
        orders = [None, " O1", *(f"O{number}" for number in range(40))]
        dates = BAD_DATES + GOOD_DATES * 3
        rows = sample_rows(
            count,
            orders,
            SALES_PRODUCT_KEYS,
            [*IDS, 98, 99],
            dates,
            dates,
            dates,
            SALES_MEASURE_VALUES,
        )
        return [(*row[:-1], *row[-1]) for row in rows]

    def make_change_feed(records):
        rows = [
            (change_id, rng.choice(CHANGE_TIMES), rng.choice("IIUUDd"), *record)
            for change_id, record in enumerate(records)
        ]
        return rows + rng.sample(rows, len(rows) // 6)

    erp_ids = [
        None,
        "NAS",
        "NASNASK1",
        "nasK2",
        *CUSTOMER_NUMBERS,
        *(f"NAS{key}" for key in CUSTOMER_NUMBERS),
    ]
    costs = [None, -5, 0, 4, 9]
    product_lines = [None, "M ", "r", "S", "T", "X"]
    countries = [None, "", "  ", "usa", " US", " de ", "Germany", " France"]
    new_customers = [(50 + i % 4, *row[1:]) for i, row in enumerate(make_customers(6))]
    return {
        CUSTOMERS: [*make_customers(90), (None,) * 7],
        PRODUCTS: sample_rows(
            36,
            [None, 1, 2, 3],
            PRODUCT_KEYS,
            NAMES,
            costs,
            product_lines,
            START_TIMES,
            START_TIMES,
        ),
        SALES: make_sales(420),
        DEMOGRAPHICS: sample_rows(
            30, erp_ids, BIRTH_DATES, [None, "", "F", " male ", "X", "\t"]
        ),
        LOCATIONS: sample_rows(
            24, [None, "K-1", "-K-2", "K–3", *CUSTOMER_NUMBERS], countries
        ),
        CATEGORIES: [
            ("AB_CD", "Tents", " Ridge", "Yes"),
            ("XY_ZZ", "Boats", "Kayaks", None),
            ("XY_ZZ", None, "Canoes", "no "),
            ("ab_cd", "Unused", "Unused", "No"),
            (None, "Unsorted", "Oddments", "No"),
        ],
        CUSTOMER_FEED: make_change_feed(make_customers(48) + new_customers),
        SALES_FEED: make_change_feed(make_sales(60)),
        EXTRACT_LINES: [
            (file_name, line_no, source_table, text)
            for (file_name, source_table), lines in LINES_BY_FILE.items()
            for line_no, text in enumerate(["any header", *lines], start=1)
        ],
    }
