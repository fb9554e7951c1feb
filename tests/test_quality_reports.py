"""Test quality reports and order checks: hand-computed results on synthetic data, and scan counts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starsmith.jobs import discover_jobs
from starsmith.operators.checks import Check, run_checks
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
)
from tests.support import (
    to_multiset,
    customer,
    make_df,
    get_physical_plan,
    make_sale,
    write_source,
)

JOBS = discover_jobs()
JAN_10 = date(2025, 1, 10)


@pytest.mark.parametrize(
    ("records", "findings"),
    [
        ([(1, "a"), (1, "a"), (2, "b"), (None, "b"), (3, None)], [5, 2, 2, 3, 1, 3]),
        ([], [0] * 6),
    ],
)
def test_all_check_types_share_one_scan(spark, tmp_path, records, findings):
    path = str(tmp_path / "rows")
    make_df(spark, "check_no int, row_count string", records).write.parquet(path)
    df = spark.read.parquet(path)
    number_col, letter_col = df.columns
    report_df = run_checks(
        [
            Check("t", "all rows", df),
            Check("t", "large numbers", df, F.col(number_col) > 1),
            Check("t", "null or repeated numbers", df, keys=[number_col], primary=True),
            Check("t", "letters", df, keys=[letter_col], listing=True),
            Check(
                "t",
                "letters of small numbers",
                df,
                F.col(number_col) < 2,
                keys=[letter_col],
            ),
            Check(
                "t",
                "incomplete or repeated pairs",
                df,
                keys=[number_col, letter_col],
                primary=True,
            ),
        ]
    )
    assert get_physical_plan(report_df).count("FileScan") == 1
    assert to_multiset(report_df.select("check_no", "result_rows")) == to_multiset(
        enumerate(findings, start=1)
    )


def test_grouped_check_rejects_table_rows_argument(spark):
    with pytest.raises(ValueError, match="table_rows"):
        run_checks(
            [Check("t", "ids", spark.range(1), keys=["id"], table_rows=F.count("*"))]
        )


def test_silver_report_scans_each_table_once_plus_raw_due_dates(spark, tiny_source):
    assert (
        get_physical_plan(JOBS["silver_quality_report"](spark, tiny_source)).count(
            "FileScan"
        )
        == 7
    )


def test_bronze_report_counts_rows_or_distinct_values_per_check(spark, tmp_path):
    invalid_amount_sale = ("O4", "P1", 1, 20250110, 0, 0, 11, 1, 10)
    tables = {
        CUSTOMERS: [
            *[customer(1, first=" Ada")] * 3,
            customer(2, first="Bo\t", last="Lind "),
            customer(None, first=None),
        ],
        PRODUCTS: [(10, "AB-CD-P1", "Tent", 4, "M", None, None)],
        SALES: [
            *[make_sale(" O1", "P9", 9)] * 2,
            make_sale("O2", "P9", 1, ordered=0),
            make_sale("O2", "P1", 9, ordered=20500102),
            make_sale("O3", "P9", None, ordered=20500101),
            make_sale("O3", ordered=None, price=-10),
            *[invalid_amount_sale] * 2,
            make_sale("O5", quantity=0),
        ],
        DEMOGRAPHICS: [
            ("NASK1", date(1926, 1, 1), "F"),
            ("K2", date(2026, 1, 1), "M"),
            *[("k2", date(1925, 12, 31), "M")] * 3,
            (None, date(2026, 1, 2), None),
        ],
        CATEGORIES: [
            ("AB_CD", " Camping", "Tents ", "No"),
            (" EF_GH", "Boats", None, "No"),
        ],
    }
    report_df = JOBS["bronze_quality_report"](spark, write_source(tmp_path, tables))
    assert to_multiset(report_df) == to_multiset(
        [
            (1, CUSTOMERS, 2, False),
            (2, CUSTOMERS, 3, False),
            (3, CUSTOMERS, 1, False),
            (4, CUSTOMERS, 0, True),
            (5, SALES, 2, False),
            (6, SALES, 2, False),
            (7, SALES, 2, False),
            (8, SALES, 2, False),
            (9, DEMOGRAPHICS, 3, False),
            (10, DEMOGRAPHICS, 2, False),
            (11, CATEGORIES, 1, False),
        ]
    )


def test_order_consistency_flags_mismatched_lines_including_nulls(spark, tmp_path):
    lines = [
        *[make_sale("alike")] * 2,
        *[make_sale("all null", customer=None, ordered=0)] * 2,
        *[make_sale("gap")] * 2,
        make_sale("gap", customer=None, ordered=20250230),
        make_sale("two buyers"),
        make_sale("two buyers", customer=2),
        make_sale("two days", customer=None),
        make_sale("two days", customer=None, ordered=20250111),
        make_sale("alike ", customer=2),
        make_sale(None),
        make_sale(None, customer=2),
    ]
    actual = JOBS["check_order_consistency"](
        spark, write_source(tmp_path, {SALES: lines})
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("gap", 3, 1, 1, 1, 1, 1, JAN_10),
            ("two buyers", 2, 2, 1, 0, 0, None, JAN_10),
            ("two days", 2, 0, 2, 2, 0, None, None),
        ]
    )


def test_price_outliers_differ_from_lower_median_by_more_than_3x(spark, tmp_path):
    prices = {
        "P1": [9, 10, 30, 30, 40, 90, 91, 91, -500, -500],
        "P2": [1, 100],
        "p2": [1000],
        None: [1, 1, 100],
    }
    lines = [
        make_sale("O1", product, price=price)
        for product in prices
        for price in prices[product]
    ]
    actual = JOBS["check_price_outliers"](spark, write_source(tmp_path, {SALES: lines}))
    outliers = [("P1", 9, 30), ("P1", 91, 30), ("P1", 91, 30), ("P2", 100, 1)]
    assert to_multiset(actual) == to_multiset(
        ("O1", product, JAN_10, *rest) for product, *rest in outliers
    )
