"""Check job output against hand-calculated results for a small synthetic dataset."""

from datetime import date, datetime

import pytest

from starsmith.functions.text import standardize_values, strip_prefix, map_synonyms
from starsmith.jobs import discover_jobs
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import to_multiset, make_df, parallel_map, write_source

CREATE_DATE = date(2020, 1, 1)

TABLES = {
    CUSTOMERS: [
        (2, "K2", "Old", "Name", "S", "M", None),
        (2, "K2", " Bo ", "Lind", "m ", None, CREATE_DATE),
        (1, "K1", "Ada", "Berg", "S", "F", CREATE_DATE),
        (3, None, "Cy", None, None, None, None),
        (4, None, "Di", None, None, None, None),
        (None, "K9", "No", "Id", "S", "F", CREATE_DATE),
    ],
    DEMOGRAPHICS: [
        ("NASK1", date(2026, 1, 2), "Male"),
        ("K2", date(1923, 12, 31), " male"),
    ],
    LOCATIONS: [("K-1", "DE"), ("K-2", "USA"), ("K-2", " ")],
    CATEGORIES: [("AB_CD", "Camping", "Tents", "No")],
    PRODUCTS: [
        (10, "AB-CD-P1", "Tent", 4, "M ", datetime(2024, 1, 1), None),
        (11, "AB-CD-P1", "Tent", 6, "M ", datetime(2025, 2, 1), None),
        (12, "XX-YY-P2", "Rope", None, "?", datetime(2025, 2, 1), None),
        (13, "AB-CD-P3", "Peg", -1, "T", None, None),
    ],
    SALES: [
        ("O1", "P1", 1, 20250131, 20250131, 20250210, 20, 2, 10),
        ("O2", "P1", 1, 20250201, 20250131, 0, None, 1, 10),
        ("O3", "P2", 2, 20250230, 0, 0, 9, 3, None),
        ("O4", "P9", None, 20250301, 0, 0, 5, 1, 5),
    ],
}

JAN_1, FEB_1, MAR_1 = (date(2025, month, 1) for month in (1, 2, 3))
JAN_31 = date(2025, 1, 31)

# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "dim_customers": (
        "customer_key customer_id first_name country marital_status gender birthdate",
        [
            (1, 1, "Ada", "Germany", "Single", "Female", None),
            (2, 2, "Bo", "United States", "Married", "Male", date(1923, 12, 31)),
            (3, 2, "Bo", "n/a", "Married", "Male", date(1923, 12, 31)),
            (4, 3, "Cy", None, "n/a", "n/a", None),
            (5, 4, "Di", None, "n/a", "n/a", None),
        ],
    ),
    "dim_products": (
        "product_key product_id product_number category cost product_line start_date",
        [
            (1, 13, "P3", "Camping", -1, "Touring", None),
            (2, 11, "P1", "Camping", 6, "Mountain", FEB_1),
            (3, 12, "P2", None, 0, "n/a", FEB_1),
        ],
    ),
    "fact_sales": (
        "order_number product_key customer_key order_date sales_amount price",
        [
            ("O1", 2, 1, JAN_31, 20, 10),
            ("O2", 2, 1, FEB_1, 10, 10),
            ("O3", 3, 2, None, 9, 3),
            ("O3", 3, 3, None, 9, 3),
            ("O4", None, None, MAR_1, 5, 5),
        ],
    ),
    "check_unique_customer_numbers": ("cst_key", []),
    "check_unique_order_lines": ("sls_ord_num", []),
    "check_validity_range": ("prd_id", []),
    "check_primary_key": (
        "table_name key_value row_count",
        [(CUSTOMERS, 2, 2), (CUSTOMERS, None, 1)],
    ),
    "check_whitespace": ("column_name value side", [("cst_firstname", " Bo ", "both")]),
    "check_non_negative": (
        "layer prd_id prd_cost",
        [("bronze", 12, None), ("bronze", 13, -1), ("silver", 13, -1)],
    ),
    # February 30 passes the range check, so only the zero dates are flagged.
    "check_int_dates": (
        "sls_ord_num bad_value",
        [("O2", None), ("O3", None), ("O3", None), ("O4", None), ("O4", None)],
    ),
    "check_amount_rule": (
        "layer sls_sales sls_quantity sls_price line_count",
        [("bronze", None, 1, 10, 1), ("bronze", 9, 3, None, 1)],
    ),
    "check_date_bounds": (
        "layer bdate",
        [
            ("bronze", date(2026, 1, 2)),
            ("bronze", date(1923, 12, 31)),
            ("silver", date(1923, 12, 31)),
        ],
    ),
    "check_join_fanout": ("business_key row_count sales_lines", [("2", 2, 1)]),
    "check_date_order": ("sls_ord_num", [("O2",)]),
    "check_fact_links": ("order_number", [("O4",)]),
    "find_unsold_products": ("prd_id", [(13,)]),
    "silver_quality_report": (
        "check_no result_rows",
        list(enumerate([0, 0, 3, 0, 0, 1, 3, 0, 3, 1, 0, 1, 1, 3, 0, 1], start=1)),
    ),
    "gold_quality_report": (
        "check_no table_rows result_rows passed",
        [(1, 5, 0, True), (2, 3, 0, True), (3, 5, 1, False)],
    ),
    "report_customers": (
        "customer_key age order_count revenue recency_days avg_order_value",
        [
            (1, None, 2, 30, 334, 15),
            (2, 102, 1, 9, None, 9),
            (3, 102, 1, 9, None, 9),
            (4, None, 0, 0, None, None),
            (5, None, 0, 0, None, None),
        ],
    ),
    "report_products": (
        "product_number order_count customer_count quantity revenue last_sale_date avg_unit_price",
        [
            ("P1", 2, 1, 3, 30, FEB_1, 10),
            ("P2", 1, 2, 6, 18, None, 3),
            ("P3", 0, 0, 0, 0, None, None),
        ],
    ),
    "report_sales_monthly": (
        "order_month customer_count revenue running_revenue previous_month_revenue",
        [(JAN_1, 1, 20, 20, None), (FEB_1, 1, 10, 30, 20), (MAR_1, 0, 5, 35, 10)],
    ),
    "cohort_retention": (
        "cohort_month months_since active_customers revenue retention",
        [(JAN_1, 0, 1, 20, 1), (JAN_1, 1, 1, 10, 1)],
    ),
    # Validity boundary: O1 is on the last day of one product version, O2 on the first of the next.
    "margin_at_order_date": (
        "product_number line_count uncosted_lines revenue cost margin",
        [("P1", 2, 0, 30, 14, 16), ("P9", 1, 1, 5, 0, 0)],
    ),
    "golden_customer_records": (
        "cluster_id country gender order_count revenue",
        [
            (1, "Germany", "Female", 2, 30),
            (2, "United States", "Male", 1, 9),
            (3, None, None, 0, 0),
            (4, None, None, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("worked"), TABLES)
    jobs = discover_jobs()
    return dict(
        zip(EXPECTED, parallel_map(lambda name: jobs[name](spark, source), EXPECTED))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    columns, expected_rows = EXPECTED[name]
    assert to_multiset(results[name].select(columns.split())) == to_multiset(
        expected_rows
    )


def test_text_functions_match_non_ascii_values(spark):
    input_df = make_df(
        spark, "a string, b string, c string", [(" españa", "Männlich", "straße7")]
    )
    cleansed_df = input_df.select(
        standardize_values("a", {"Spain": ["España"]}),
        map_synonyms("b", {"Male": ["männlich", "Männlich"]}),
        strip_prefix("c", "Straße"),
    )
    assert tuple(cleansed_df.first()) == ("Spain", "Male", "7")
