"""Tests for jobs that run against an already populated warehouse, using synthetic data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from starsmith.plans import deliveries, loads, merges
from starsmith.plans.audit import LoadFailedError
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import BRONZE, SILVER, Warehouse
from starsmith.sources.files import Folder
from starsmith.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from starsmith.sources.tables import Table
from tests.support import to_multiset, change, customer, make_sale, write_source


def test_product_history_is_preserved_when_bronze_has_only_incremental_rows(
    spark, tmp_path, target
):
    tables = {
        PRODUCTS: [(1, "AB-CD-P1", "tent", 5, "M", datetime(2024, 1, 1), None)],
        EXTRACT_LINES: [("f", 2, PRODUCTS, "2,AB-CD-P1,tent,6,M,2025-01-01,")],
    }
    source = write_source(tmp_path, tables)
    loads.reload_silver_table(spark, source, target, table=PRODUCTS)
    deliveries.quarantine_extract_lines(spark, source, target)
    for _ in range(2):
        history = deliveries.merge_product_versions(spark, source, target)
        assert to_multiset(history.select("prd_id", "prd_end_dt")) == to_multiset(
            [(1, date(2024, 12, 31)), (2, None)]
        )

    bronze = Warehouse(spark, target).table(BRONZE, PRODUCTS)
    bronze.full_refresh(bronze.read().where("prd_id = 2"))
    with pytest.raises(ValueError, match="bronze lacks 1"):
        deliveries.merge_product_versions(spark, source, target)
    assert Layers(spark, target).silver(PRODUCTS).count() == 2


def test_failed_commit_is_audited_and_preserves_previous_star_snapshot(
    spark, tmp_path, target, monkeypatch
):
    def load(name, customers):
        tables = {CUSTOMERS: customers, SALES: [make_sale(customer=5)]}
        loads.load_gold(spark, write_source(tmp_path / name, tables), target)

    def failing_commit(folder, name, text):
        if '"dim_customers": ' in text:
            raise ConnectionError("made-up outage")
        folder.add_bytes(name, text.encode())

    load("first", [customer(5, "Buyer")])
    with monkeypatch.context() as patch, pytest.raises(LoadFailedError):
        patch.setattr(Folder, "add_text", failing_commit)
        load("second", [customer(1, "Other"), customer(5, "Buyer")])
    audit = (
        loads.load_audit(spark, target).where("run_no = 2").select("status", "error")
    )
    assert to_multiset(audit) == {("failed", "ConnectionError: made-up outage"): 4}

    reader = Layers(spark, target)
    assert reader.star().dim_customers.count() == 1
    load("third", [customer(1, "Other"), customer(5, "Buyer")])
    assert len(list(Path(target, "control", "star_versions").glob("*.json"))) == 2
    for layers, key in [(reader, 1), (Layers(spark, target), 2)]:
        assert layers.facts("customer_key", "first_name").first()[-2:] == (key, "Buyer")


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_summary_and_history_are_independent_of_feed_order(
    spark, tmp_path, target, order
):
    for batch in order:
        tables = {
            CUSTOMERS: [customer(1, "A"), customer(2, "Z")],
            SALES: [make_sale()],
            CUSTOMER_FEED: [change(batch, batch + 1, "U", customer(1, "BC"[batch]))],
            SALES_FEED: [
                change(batch, 1, "I", make_sale(f"N{batch}")),
                change(
                    batch + 2,
                    batch + 1,
                    "U",
                    make_sale("moved", ordered=20250310 + 100 * batch),
                ),
            ],
        }
        source = write_source(tmp_path / str(batch), tables)
        summary = merges.refresh_changed_months(spark, source, target)
        history = merges.customer_history(spark, source, target)
    expected_counts = [(date(2025, 1, 1), 3), (date(2025, 4, 1), 1)]
    assert to_multiset(summary.select("order_month", "line_count")) == to_multiset(
        expected_counts
    )
    first_ts = datetime(2026, 1, 1)
    second_ts = datetime(2026, 1, 2)
    versions = [
        (1, "A", None, first_ts),
        (2, "B", first_ts, second_ts),
        (3, "C", second_ts, None),
    ]
    stored = history.select("version_no", "cst_firstname", "valid_from", "valid_to")
    assert to_multiset(stored) == to_multiset([*versions, (1, "Z", None, None)])


def test_redelivered_file_appends_corrected_and_new_lines(spark, tmp_path, target):
    valid_line = "O1,P1,1,20250110,0,0,10,1,10"
    for name, raw_lines in [
        ("first", [valid_line, "damaged"]),
        ("second", [valid_line] * 3),
    ]:
        lines = [
            ("f", line_no, SALES, text) for line_no, text in enumerate(raw_lines, 2)
        ]
        source = write_source(tmp_path / name, {EXTRACT_LINES: lines})
        stored = deliveries.ingest_sales_csv(spark, source, target)
    assert to_multiset(stored.select("line_no")) == to_multiset(zip([2, 3, 4]))


def test_append_quarantines_malformed_lines(spark, tmp_path, target):
    source = write_source(tmp_path, {EXTRACT_LINES: [("f", 2, SALES, "damaged")]})
    deliveries.append_silver_sales(spark, source, target)
    quarantine = deliveries.line_quarantine_table(Warehouse(spark, target)).read()
    assert to_multiset(quarantine.select("line_text", "reason")) == {
        ("damaged", "field_count"): 1
    }


def test_only_affected_partition_is_aggregated_and_rewritten_after_full_load(
    spark, tmp_path, target, monkeypatch
):
    sales = [
        make_sale("O1"),
        make_sale("O2", ordered=20250210),
        make_sale("O3", ordered=20250211),
    ]
    source = write_source(
        tmp_path, {SALES: sales, SALES_FEED: [change(1, 1, "D", make_sale("O2"))]}
    )
    loads.load_silver(spark, source, target)
    before = Layers(spark, target).silver(SALES)
    inputs_by_table = {}
    original_write = Table.write

    def spy_write(table, rows, *args):
        inputs_by_table[Path(table.path).name] = " ".join(rows.inputFiles())
        return original_write(table, rows, *args)

    monkeypatch.setattr(Table, "write", spy_write)
    merges.refresh_changed_months(spark, source, target)
    scanned_files = inputs_by_table["report_product_months"]
    assert "2025-02-01" in scanned_files and "2025-01-01" not in scanned_files
    after = merges.merge_sales_changes(spark, source, target)
    (unchanged_file,) = set(before.inputFiles()) & set(after.inputFiles())
    assert "2025-01-01" in unchanged_file


def test_warehouses_with_same_directory_name_do_not_collide_in_catalog(spark, tmp_path):
    def load(env, country):
        source = write_source(tmp_path / country, {LOCATIONS: [("K1", country)]})
        loads.reload_silver_table(
            spark, source, f"{tmp_path}/{env}/twin", table=LOCATIONS
        )

    load("prod", "Peru")
    with pytest.raises(ValueError, match="another warehouse"):
        load("test", "Chad")
    Warehouse(spark, f"{tmp_path}/test/twin").table(SILVER, LOCATIONS).full_refresh(
        spark.range(1)
    )
    loads.name_warehouse(spark, f"{tmp_path}/test/twin", name="other_twin")
    load("test", "Chad")
    assert spark.table(f"twin_silver.{LOCATIONS}").first().cntry == "Peru"
    assert spark.table(f"other_twin_silver.{LOCATIONS}").first().cntry == "Chad"


def test_custom_extract_paths_load_with_current_time_and_layer_can_be_recreated(
    spark, tmp_path, target
):
    paths = {
        name: f"{name[:3]}/Export {i}.txt" for i, name in enumerate(EXTRACT_SCHEMAS)
    }
    paths[SALES] = str(tmp_path / paths[SALES])
    past_date = date.today() - timedelta(2)
    future_date = date.today() + timedelta(2)
    for name, path in paths.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        content = (
            f"a,b,c\nK1,{past_date},F\nK2,{future_date},F\n"
            if name == DEMOGRAPHICS
            else ""
        )
        (tmp_path / path).write_text(content)
    totals = loads.load_bronze(spark, str(tmp_path), target, paths=paths)
    assert to_multiset(totals.where("row_count > 0").drop("table_name")) == to_multiset(
        [("cid", 2, 0, 2, 4), ("bdate", 2, 0, 2, None), ("gen", 2, 0, 1, 2)]
    )
    silver = loads.reload_silver_table(spark, target, target, table=DEMOGRAPHICS)
    assert to_multiset(silver.select("bdate")) == to_multiset(zip([past_date, None]))
    assert abs(silver.first().dwh_create_date - datetime.now()) < timedelta(1)

    Warehouse(spark, target).table(BRONZE, DEMOGRAPHICS).full_refresh(spark.range(3))
    column_info = loads.recreate_layer(spark, target).where(
        "column_name IN ('bdate', 'id')"
    )
    assert to_multiset(
        column_info.where(column_info.table_name == DEMOGRAPHICS).drop("table_name")
    ) == to_multiset(
        [(BRONZE, "bdate", 2, "date", 0, 0), (SILVER, "bdate", 2, "date", 2, 1)]
    )
