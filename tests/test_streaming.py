"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from starsmith.definitions import get_definition_sql
from starsmith.plans.deliveries import delivered_rows, line_quarantine_table
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXTRACT_LINES,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from starsmith.sources.tables import Table
from starsmith.streaming import customers, ingest, runtime, sales
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    change,
    customer,
    write_landing_file,
    make_sale,
    write_source,
)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def split_rows_in_half(table_name):
    rows = generate_edge_case_tables()[table_name]
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


def delete_last_commit(target):
    """Delete the first batch's checkpoint commit to simulate a crash just after its writes."""
    for commit in Path(target).glob("streams/*/checkpoint/commits/*0*"):
        commit.unlink()


def test_bronze_ingest_is_idempotent_on_batch_replay(
    spark, odd_source, landing, target
):
    first_batch, second_batch = split_rows_in_half(EXTRACT_LINES)
    write_landing_file(landing, EXTRACT_LINES, first_batch)
    ingest.stream_bronze_ingest(spark, landing, target)
    delete_last_commit(target)
    write_landing_file(landing, EXTRACT_LINES, second_batch)
    summary = to_multiset(ingest.stream_bronze_ingest(spark, landing, target))

    warehouse = Warehouse(spark, target)
    quarantine_df = line_quarantine_table(warehouse).read()
    assert_matches_sql(
        quarantine_df, odd_source, get_definition_sql("quarantine_extract_lines")
    )
    assert_matches_sql(
        delivered_rows(warehouse, SALES),
        odd_source,
        get_definition_sql("ingest_sales_csv"),
    )
    assert {("erp_loc_a101", 2, 0, 1, 2), ("CRM_CUST_INFO", 0, 1, 0, 0)} <= set(summary)


def test_fact_stream_uses_initial_dimension_snapshot_across_replay(
    spark, odd_source, empty_source, landing, target
):
    first_batch, second_batch = split_rows_in_half(SALES)
    write_landing_file(landing, SALES, first_batch)
    sales.stream_fact_sales(spark, landing, target, master_data=odd_source)
    delete_last_commit(target)
    write_landing_file(landing, SALES, second_batch)
    facts_df = sales.stream_fact_sales(spark, landing, target, master_data=empty_source)
    assert_matches_sql(facts_df, odd_source, get_definition_sql("fact_sales"))


def test_latest_customers_match_silver_customers(spark, odd_source, landing, target):
    for rows in split_rows_in_half(CUSTOMERS):
        write_landing_file(landing, CUSTOMERS, rows)
        latest_df = customers.stream_latest_customers(spark, landing, target)
    assert_matches_sql(
        latest_df.drop("record_count"),
        odd_source,
        get_definition_sql("silver_customers"),
    )
    counts_sql = """
        SELECT cst_id, count(*) AS record_count FROM crm_cust_info WHERE cst_id NOTNULL GROUP BY ALL
    """
    assert_matches_sql(
        latest_df.select("cst_id", "record_count"), odd_source, counts_sql
    )


def test_change_log_deduplicates_events_across_restart(
    spark, odd_source, landing, target
):
    for rows in split_rows_in_half(SALES_FEED):
        write_landing_file(landing, SALES_FEED, rows)
        change_log_df = sales.stream_dedupe_changes(spark, landing, target)
    assert_matches_sql(change_log_df, odd_source, get_definition_sql("sales_changes"))
    offset_log = Path(
        target, "streams/sales_change_log/checkpoint/offsets/0"
    ).read_text()
    assert "RocksDB" in offset_log
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_daily_totals_include_late_data_across_replay_and_compaction(
    spark, landing, target, monkeypatch
):
    monkeypatch.setattr(runtime, "COMPACT_AFTER_BATCHES", 2)
    write_landing_file(
        landing, SALES, [make_sale(), make_sale(), make_sale(product=None, ordered=0)]
    )
    sales.stream_daily_sales(spark, landing, target)
    delete_last_commit(target)
    write_landing_file(landing, SALES, [make_sale(ordered=20500101)])
    write_landing_file(landing, SALES, [make_sale(quantity=3)])
    assert to_multiset(
        sales.stream_daily_sales(spark, landing, target, batch_bytes=1)
    ) == to_multiset(
        [
            (date(2025, 1, 10), "P1", 3, 5, 50),
            (date(2050, 1, 1), "P1", 1, 1, 10),
            (None, None, 1, 1, 10),
        ]
    )


def test_order_totals_use_latest_change_per_line(spark, landing, target):
    update_event = change(3, 5, "U", make_sale("A", "P1", quantity=4))
    first_batch = [
        update_event,
        change(4, 6, "D", make_sale("A", "P2")),
        change(5, 1, "I", make_sale("B")),
    ]
    late_batch = [
        change(1, 5, "I", make_sale("A", "P1")),
        change(2, 1, "I", make_sale("A", "P2")),
        update_event,
    ]
    late_batch += [
        change(6, 2, "I", make_sale("A", "P3")),
        change(7, 9, "I", make_sale("A", None)),
    ]
    for rows in (first_batch, late_batch):
        write_landing_file(landing, SALES_FEED, rows)
        totals_df = sales.stream_order_totals(spark, landing, target)
    assert to_multiset(totals_df) == to_multiset(
        [
            ("A", 2, 1, 5, 50, datetime(2026, 1, 6)),
            ("B", 1, 0, 1, 10, datetime(2026, 1, 1)),
        ]
    )


def test_quality_monitor_counts_all_rows_but_deduplicates_violations(
    spark, tmp_path, landing, target
):
    master_data = write_source(
        tmp_path, {PRODUCTS: [(1, "AB-CD-P1", "tent", 1, "M", None, None)]}
    )
    invalid_event = change(2, 1, "U", ("O1", None, 1, 20230229, 0, 0, 21, 2, 10))
    for rows in (
        [change(1, 9, "I", make_sale()), invalid_event],
        [invalid_event, change(3, 1, "D", make_sale())],
    ):
        write_landing_file(landing, SALES_FEED, rows)
        hourly_metrics_df = sales.stream_quality_monitor(
            spark, landing, target, master_data=master_data
        )
    assert to_multiset(hourly_metrics_df) == to_multiset(
        [(datetime(2026, 1, 1), 3, 2, 1, 1, 1), (datetime(2026, 1, 9), 1, 1, 0, 0, 0)]
    )


def test_order_totals_micro_batch_does_not_read_target_table(
    spark, landing, target, monkeypatch
):
    input_files, original_write = [], Table.write

    def spy_write(table, df, *args):
        input_files.extend(df.inputFiles())
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "write", spy_write)
    for i in (1, 2):
        write_landing_file(
            landing, SALES_FEED, [change(i, i, "U", make_sale(" A", quantity=i))]
        )
    totals_df = sales.stream_order_totals(spark, landing, target, batch_bytes=1)
    assert to_multiset(totals_df.select("live_lines", "quantity")) == {(1, 2): 1}
    assert input_files and not any(target in file for file in input_files)


def test_first_week_join_bounds_are_inclusive_regardless_of_arrival_order(
    spark, landing, target
):
    registered_at = datetime(2026, 3, 5, 12)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    delays = [-microsecond, timedelta(0), week, week + microsecond]
    sales_events = [
        (i, registered_at + delay, "I", *make_sale()) for i, delay in enumerate(delays)
    ]
    registration = (7, registered_at, "I", *customer(1))
    ignored_events = [
        (8, registered_at, "U", *customer(1)),
        (9, registered_at, "I", *customer(None)),
    ]
    for customer_batch, sales_batch in [
        (ignored_events, sales_events[:2]),
        ([registration] * 2, sales_events[1:]),
    ]:
        write_landing_file(landing, CUSTOMER_FEED, customer_batch)
        write_landing_file(landing, SALES_FEED, sales_batch)
        joined_df = customers.stream_new_customer_orders(spark, landing, target)
    assert to_multiset(
        joined_df.select("customer_change_id", "sales_change_id")
    ) == to_multiset([(7, 1), (7, 2)])


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_bronze_ingest,
        sales.stream_daily_sales,
        sales.stream_dedupe_changes,
    ],
)
def test_empty_landing_zone_produces_empty_result(spark, landing, target, job):
    for table_name in (EXTRACT_LINES, SALES, SALES_FEED):
        Path(landing, table_name).mkdir(parents=True)
    assert job(spark, landing, target).isEmpty()
