"""Tests for incremental loads, merges and exports with reruns, crashes and out-of-order data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsmith.definitions import get_definition_sql
from starsmith.plans import deliveries, exports, merges
from starsmith.plans.warehouse import EXPORTS, REJECTS, SILVER, Warehouse
from starsmith.quality.rejects import quarantine_sales
from starsmith.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXTRACT_LINES,
    LOCATIONS,
    SALES,
    SALES_FEED,
)
from starsmith.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    change,
    customer,
    make_sale,
    write_source,
)


def crash_when_writing(monkeypatch, path_suffix):
    original_write = Table.write

    def crashing_write(table, *args):
        batch = original_write(table, *args)
        if table.path.endswith(path_suffix):
            raise ConnectionError("made-up crash before the commit")
        return batch

    monkeypatch.setattr(Table, "write", crashing_write)


def test_files_load_exactly_once_after_crash_and_correction(
    spark, tmp_path, target, monkeypatch
):
    def write_delivery(name, last_line):
        lines = [("a", 2, LOCATIONS, "K1,DE"), ("b", 2, LOCATIONS, "K2,DE")]
        lines.append(("b", 3, LOCATIONS, last_line))
        return write_source(tmp_path / name, {EXTRACT_LINES: lines})

    def load(source):
        ledger = deliveries.load_extract_files_strict(spark, source, target)
        return to_multiset(ledger.select("file_name", "status", "rows_stored"))

    malformed = write_delivery("damaged", "K3;US")
    corrected = write_delivery("corrected", "K3,US")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        crash_when_writing(patch, "file_ledger")
        load(malformed)
    assert load(malformed) == to_multiset([("a", "loaded", 1), ("b", "refused", 0)])
    assert load(corrected) == to_multiset([("a", "loaded", 1), ("b", "loaded", 2)])


def test_late_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, tmp_path, target
):
    def upsert(name, feed):
        tables = {
            CUSTOMERS: [customer(1), customer(2), customer(3)],
            CUSTOMER_FEED: feed,
        }
        stored = merges.upsert_customers(
            spark, write_source(tmp_path / name, tables), target
        )
        return to_multiset(stored.select("cst_id", "cst_firstname", "last_change_id"))

    null_key_change = change(9, 1, "I", customer(None))
    new_changes = [
        change(5, 20, "U", customer(1, "New")),
        change(6, 20, "D", customer(2)),
    ]
    upsert("new", [*new_changes, null_key_change])
    late_changes = [change(i, 10, "U", customer(i, "Old")) for i in (1, 2, 3)]
    assert upsert("late", [*late_changes, null_key_change]) == to_multiset(
        [(1, "New", 5), (3, "Old", 3)]
    )
    assert to_multiset(
        Warehouse(spark, target).table(REJECTS, CUSTOMER_FEED).read()
    ) == to_multiset([null_key_change])


def test_merge_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path, target, monkeypatch
):
    rows = [
        make_sale(f"O{month}", ordered=20250010 + month * 100) for month in (1, 2, 3)
    ]
    feed = [
        change(1, 1, "D", make_sale("O2")),
        change(2, 1, "U", make_sale("O3", ordered=0, quantity=5)),
    ]
    initial_source = write_source(tmp_path / "before", {SALES: rows})
    feed_source = write_source(tmp_path / "after", {SALES_FEED: feed})
    sales = merges.merge_sales_changes(spark, initial_source, target)
    summary = merges.refresh_changed_months(spark, initial_source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        crash_when_writing(patch, f"silver/{SALES}")
        merges.merge_sales_changes(spark, feed_source, target)
    assert Warehouse(spark, target).table(SILVER, SALES).read().count() == 3

    new_sales = merges.merge_sales_changes(spark, feed_source, target)
    new_summary = merges.refresh_changed_months(spark, initial_source, target)
    assert to_multiset(new_sales.select("sls_ord_num", "sls_sales")) == to_multiset(
        [("O1", 10), ("O3", 50)]
    )
    assert to_multiset(
        new_summary.select("order_month", "revenue", "refreshed")
    ) == to_multiset([(date(2025, 1, 1), 10, False), (None, 50, True)])
    for old, new in [(sales, new_sales), (summary, new_summary)]:
        (unchanged_file,) = set(old.inputFiles()) & set(new.inputFiles())
        assert "2025-01-01" in unchanged_file


def test_reactivated_customer_retains_surrogate_key(spark, tmp_path, target):
    def load(load_no, feed):
        tables = {CUSTOMERS: [customer(10), customer(20)], CUSTOMER_FEED: feed}
        source = write_source(tmp_path / str(load_no), tables)
        return merges.stable_customer_keys(spark, source, target, load_no=load_no)

    load(2, [change(1, 1, "D", customer(20)), change(2, 1, "I", customer(5))])
    assert to_multiset(load(3, [change(3, 1, "I", customer(1))])) == to_multiset(
        [
            (10, 1, 1, True, 2),
            (20, 2, 1, True, 3),
            (5, 3, 2, False, None),
            (1, 4, 3, True, 1),
        ]
    )


def test_sorted_export_is_globally_sorted_in_file_name_order(
    no_broadcast, tiny_source, target
):
    export = exports.export_sorted_sales(no_broadcast, tiny_source, target)
    files = sorted(export.inputFiles())
    keys = [
        key for file in files for key in pq.read_table(file)["line_key"].to_pylist()
    ]
    assert len(files) > 1
    assert keys == list(range(1, export.count() + 1))


def test_flat_export_is_partitioned_by_year(spark, odd_source, target):
    exports.export_flat_sales(spark, odd_source, target)
    partition_dirs = Path(target, EXPORTS, "flat_sales").glob("order_year=*")
    partition_dates = [
        pq.read_table(path)["order_date"].to_pylist() for path in partition_dirs
    ]
    years = [{day and day.year for day in days} for days in partition_dates]
    assert to_multiset(years) == to_multiset(
        zip([None, 1899, 2023, 2024, 2025, 2026, 2050])
    )


@pytest.mark.parametrize("name", ["sorted_sales", "flat_sales"])
def test_rerun_replaces_previous_export_for_external_readers(
    spark, tmp_path, target, name
):
    for run, sales in enumerate(
        [[make_sale()] * 3, [make_sale(), make_sale(ordered=20240101)]]
    ):
        source = write_source(tmp_path / str(run), {SALES: sales})
        getattr(exports, f"export_{name}")(spark, source, target)
    assert pq.read_table(Path(target, EXPORTS, name)).num_rows == 2


def test_union_of_trusted_and_quarantined_sales_equals_silver(
    spark, tiny_source, target
):
    quarantined = quarantine_sales(spark, tiny_source, target).drop("reasons")
    trusted = Warehouse(spark, target).table(SILVER, "crm_sales_trusted").read()
    assert_matches_sql(
        trusted.union(quarantined), tiny_source, get_definition_sql("silver_sales")
    )
