"""Tests for compaction, customer erasure and CDC-driven fact updates, using synthetic data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from starsmith.plans import upkeep
from starsmith.plans.layers import Layers
from starsmith.plans.live_star import refresh_star_from_feeds
from starsmith.plans.warehouse import SILVER, Warehouse
from starsmith.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    SALES_FEED,
)
from tests.support import to_multiset, change, customer, make_sale, write_source


def test_compaction_merges_small_files_and_vacuums_only_current_run_files(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path,
        {SALES: [make_sale(), make_sale(ordered=20250210), make_sale(ordered=0)]},
    )
    sales_df = Layers(spark, source).silver(SALES)
    table = Warehouse(spark, target).table(SILVER, SALES)
    table.full_refresh(sales_df)
    table.full_refresh(sales_df)
    table.append_rows(sales_df.where("NOT month(sls_order_dt) <=> 1"))
    january_dirs = table.folders_for(["2025-01-01"])
    earlier_run_dir = Path(table.path, "data", "earlier_run")
    earlier_run_dir.mkdir()

    assert to_multiset(upkeep.compact_silver_sales(spark, target)) == to_multiset(
        [
            (date(2025, 1, 1), 1, 1, 10, 1),
            (date(2025, 2, 1), 2, 1, 20, 1),
            (None, 2, 1, 20, 1),
        ]
    )
    assert table.folders_for(["2025-01-01"]) == january_dirs
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3
    assert to_multiset(upkeep.unused_storage(spark, target)) == {
        (SILVER, SALES, str(earlier_run_dir)): 1
    }
    compacted_dirs = table.folders()
    upkeep.compact(table)
    assert table.folders() == compacted_dirs


def test_erasure_removes_customer_data_and_anonymizes_sales(spark, tmp_path, target):
    deleted_customers = [
        customer(1, "Erased", key="K1"),
        customer(1, "Erased", key="shared"),
    ]
    tables = {
        CUSTOMERS: [
            *deleted_customers,
            customer(None, "Erased", key=" k1"),
            customer(2, key="SHARED"),
        ],
        DEMOGRAPHICS: [
            ("NASK1", None, "Erased"),
            ("shared", None, "F"),
            (None, None, "F"),
        ],
        LOCATIONS: [("K-1", "Erased"), ("", "DE")],
        SALES: [make_sale(customer=1), make_sale(customer=2), make_sale(customer=None)],
        CUSTOMER_FEED: [
            change(1, 1, "D", customer(1)),
            change(2, 1, "D", customer(2)),
            change(3, 2, "I", customer(2)),
        ],
    }
    report_df = upkeep.erase_deleted_customers(
        spark, write_source(tmp_path, tables), target
    )
    assert report_df.count() == 15
    assert to_multiset(
        report_df.where("rows_before > 0 AND layer != 'silver'").drop("layer")
    ) == to_multiset(
        [
            (CUSTOMERS, 4, 1, None),
            (DEMOGRAPHICS, 3, 2, None),
            (LOCATIONS, 2, 1, None),
            (SALES, 3, 3, 2),
            ("dim_customers", 2, 1, None),
            ("fact_sales", 3, 3, 2),
        ]
    )
    files = Path(target).rglob("*.parquet")
    assert not any(
        "Erased" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )


def test_customer_inserts_and_deletes_update_fact_customer_keys(
    spark, tmp_path, target
):
    def load_batch(batch_name, tables):
        fact_df = refresh_star_from_feeds(
            spark, write_source(tmp_path / batch_name, tables), target
        )
        return fact_df, to_multiset(
            fact_df.select("order_number", "customer_key", "last_change_id")
        )

    sales_rows = [
        make_sale(f"O{n}", customer=n, ordered=20250010 + 100 * n) for n in (1, 5, 7)
    ]
    sale_update = change(8, 9, "U", sales_rows[0])
    before_df, rows = load_batch(
        "first",
        {
            CUSTOMERS: [customer(5), customer(7)],
            SALES: sales_rows,
            SALES_FEED: [sale_update],
        },
    )
    assert rows == to_multiset([("O1", None, 8), ("O5", 1, None), ("O7", 2, None)])

    customer_changes = [change(1, 1, "I", customer(1)), change(2, 1, "D", customer(5))]
    stale_delete = change(7, 1, "D", sales_rows[0])
    after_df, rows = load_batch(
        "late", {CUSTOMER_FEED: customer_changes, SALES_FEED: [stale_delete]}
    )
    assert rows == to_multiset([("O1", 3, 8), ("O5", None, None), ("O7", 2, None)])
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "2025-07-01" in unchanged_file
