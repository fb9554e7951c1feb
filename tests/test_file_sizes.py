"""Tests for splitting large files across tasks and compacting small files. All data is synthetic."""

from pathlib import Path

import pytest

from starsmith.plans.loads import load_extracts
from starsmith.plans.warehouse import BRONZE, Warehouse
from starsmith.sources.extracts import ingest_csv, write_csv
from starsmith.sources.schemas import CATEGORIES, EXTRACT_SCHEMAS, LOCATIONS, SALES
from starsmith.sources.tables import Table
from starsmith.streaming import runtime
from starsmith.streaming.sales import stream_fact_sales
from tests.support import (
    to_multiset,
    make_df,
    write_landing_file,
    max_partition_fraction,
    make_sale,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    'a,"b"',
    "#first",
    "\x00",
    "a\x00b",
    "\t \x85",
    "cid",
    "\\",
]


@pytest.mark.parametrize(
    ("more", "splittable"), [([], True), (["two\nlines"], False), (["ends\r"], False)]
)
def test_csv_is_splittable_unless_values_contain_line_breaks(
    spark, tmp_path, more, splittable
):
    session = spark.newSession()
    schema = EXTRACT_SCHEMAS[LOCATIONS]
    path = f"{tmp_path}/rows.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    rows = [(a, b) for a in EDGE_CASE_TEXTS + more for b in EDGE_CASE_TEXTS + more]
    options = write_csv(make_df(session, schema, rows).coalesce(1), path)
    ingested_df = ingest_csv(session, path, schema, **options)
    assert to_multiset(ingested_df) == to_multiset(rows)
    assert (max_partition_fraction(ingested_df) < 0.5) == splittable


def test_reader_options_can_be_overridden_per_extract(spark, tmp_path, target):
    lines = {LOCATIONS: 'K1,"New\nZealand"\n', CATEGORIES: "A;B;C;Yes\n"}
    for name in EXTRACT_SCHEMAS:
        Path(tmp_path, f"{name}.csv").write_text(f"header\n{lines.get(name, '')}")
    options = {f"{LOCATIONS}.sep": ",", "sep": ";", f"{LOCATIONS}.multiLine": "true"}
    load_extracts(spark, str(tmp_path), target, csv_options=options)

    warehouse = Warehouse(spark, target)
    assert to_multiset(warehouse.table(BRONZE, LOCATIONS).read()) == {
        ("K1", "New\nZealand"): 1
    }
    assert to_multiset(warehouse.table(BRONZE, CATEGORIES).read()) == {
        ("A", "B", "C", "Yes"): 1
    }
    with pytest.raises(ValueError, match="no extracts called"):
        load_extracts(spark, str(tmp_path), target, csv_options={"sales.sep": ";"})


def test_fact_stream_compacts_small_batches(
    spark, tmp_path, target, empty_source, monkeypatch
):
    monkeypatch.setattr(runtime, "COMPACT_AFTER_BATCHES", 2)
    orders = ["A", "B", "B", "C"]
    for order in orders:
        write_landing_file(tmp_path, SALES, [make_sale(order)])
    facts = stream_fact_sales(
        spark, str(tmp_path), target, master_data=empty_source, batch_bytes=1
    )

    assert sorted(row.order_number for row in facts.collect()) == orders
    table = runtime.Stream(Warehouse(spark, target), "fact_sales").table("output")
    assert (len(table.folders()), len(table.unused_folders())) == (1, 3)
    assert table.marks() == {"fact_sales": 3}


def test_compaction_skips_large_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_FOLDER_BYTES", 10_000)
    table = Table(spark, f"{tmp_path}/numbers")
    _, large_batch, _ = (
        table.append_rows(spark.range(n, numPartitions=1)) for n in (2, 50_000, 3)
    )
    runtime.compact_small_batches(table, runtime.COMPACT_AFTER_BATCHES - 1)
    assert (
        table.folders()[:-1] == large_batch.folders and table.read().count() == 50_005
    )
