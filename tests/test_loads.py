"""Tests for full loads from CSV to gold, including reruns, failures and views."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsmith.definitions import get_definition_sql, expand_sql_references
from starsmith.jobs import discover_jobs
from starsmith.plans import loads
from starsmith.plans.audit import LayerLoad, LoadFailedError
from starsmith.plans.gold import StarSchema
from starsmith.plans.layers import Layers
from starsmith.plans.refresh import refresh_all_layers
from starsmith.plans.views import publish_views
from starsmith.plans.warehouse import BRONZE, CONTROL, GOLD, SILVER, Warehouse
from starsmith.sources.extracts import read_source, write_csv
from starsmith.sources.schemas import (
    CUSTOMERS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    SALES,
    SILVER_SCHEMAS,
)
from tests.support import assert_matches_sql, customer, parallel_map, write_source

FIRST = datetime(2026, 1, 1)
SECOND = datetime(2026, 1, 2)


@pytest.fixture(scope="module")
def refreshed(spark, odd_source, tmp_path_factory):
    """Load the edge-case data from CSV and return the warehouse and the refresh result."""
    csv_dir, root = (
        str(tmp_path_factory.mktemp(name)) for name in ("csv", "refreshed")
    )
    for name in EXTRACT_SCHEMAS:
        write_csv(read_source(spark, odd_source, name), f"{csv_dir}/{name}.csv")
    return Warehouse(spark, root), refresh_all_layers(
        spark, csv_dir, root, load_time=FIRST
    )


def test_refresh_returns_totals_from_new_star_schema(refreshed, odd_source):
    totals_sql = """
        SELECT country, category, year(order_date) AS order_year, count(*) AS line_count,
               coalesce(sum(quantity), 0) AS quantity, coalesce(sum(sales_amount), 0) AS revenue
        FROM $wide_facts GROUP BY ALL
    """
    assert_matches_sql(refreshed[1], odd_source, expand_sql_references(totals_sql))


def test_refresh_stores_raw_bronze_audit_log_and_quality_results(
    spark, refreshed, odd_source
):
    warehouse, _ = refreshed
    for name in EXTRACT_SCHEMAS:
        assert_matches_sql(
            warehouse.table(BRONZE, name).read(), odd_source, f"FROM {name}"
        )
    audit = loads.load_audit(spark, warehouse.root).where(
        "status = 'loaded' AND seconds > 0"
    )
    assert dict(audit.groupBy("layer").count().collect()) == {
        BRONZE: 7,
        SILVER: 7,
        GOLD: 4,
    }
    checks = warehouse.table(CONTROL, "quality_results").read()
    assert dict(checks.groupBy("layer").count().collect()) == {SILVER: 16, GOLD: 3}


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "export_flat_sales",
        "sales_cube",
        "reconcile_layers",
        "silver_quality_report",
    ],
)
def test_jobs_return_same_results_from_warehouse_and_extracts(
    spark, refreshed, odd_source, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, refreshed[0].root),
        odd_source,
        get_definition_sql(name),
    )


def test_stored_tables_can_be_reattached_to_the_catalog(spark, refreshed, odd_source):
    warehouse, _ = refreshed
    fact_table_name = warehouse.table(GOLD, "fact_sales").catalog_name
    spark.sql(f"DROP TABLE {fact_table_name}")
    warehouse.attach()
    assert_matches_sql(
        spark.table(fact_table_name), odd_source, get_definition_sql("fact_sales")
    )


def test_silver_output_matches_declared_schemas(spark, empty_source):
    layers = Layers(spark, empty_source)
    actual_schemas = {
        name: layers.silver(name).schema.toNullable() for name in SILVER_SCHEMAS
    }
    assert actual_schemas == SILVER_SCHEMAS


@pytest.mark.parametrize("line", ["x,K1,Ada,Berg,S,F,2026-01-01", "1,K1,Ada"])
def test_malformed_row_fails_bronze_load(spark, tmp_path, target, line):
    # The malformed line is synthetic test data.
    Path(tmp_path, f"{CUSTOMERS}.csv").write_text(f"a,b,c,d,e,f,g\n2,K2,,,,,\n{line}\n")
    with pytest.raises(LoadFailedError, match=f"bronze.{CUSTOMERS}"):
        loads.load_bronze(spark, str(tmp_path), target)
    assert Warehouse(spark, target).table(BRONZE, CUSTOMERS).read().isEmpty()


def test_failed_load_is_audited_and_resumed_from_storage(spark, odd_source, target):
    warehouse = Warehouse(spark, target)
    layers = Layers(spark, odd_source)
    initial_status = loads.load_silver(spark, odd_source, target, load_time=FIRST)
    baseline = {row.table_name: row for row in initial_status.collect()}

    def read_bronze_with_failure(name):
        predicate = (
            "assert_true(sls_quantity < 5, 'made up') IS NULL"
            if name == SALES
            else "true"
        )
        return layers.bronze(name).where(predicate)

    def collect_statuses(status_df):
        tables = {row.table_name: row for row in status_df.collect()}
        assert all(
            tables[name].rows_stored == baseline[name].rows_stored for name in baseline
        )
        return [
            (tables[name].status, tables[name].load_time) for name in EXTRACT_SCHEMAS
        ]

    with pytest.raises(LoadFailedError):
        loads.refresh_silver(warehouse, read_bronze_with_failure, SECOND)
    audit = loads.load_audit(spark, target).where("run_no = 2")
    assert "made up" in audit.where(F.col("table_name") == SALES).first().error
    assert collect_statuses(loads.silver_status(warehouse, audit)) == (
        [("loaded", SECOND)] * 2 + [("failed", FIRST)] + [("not_reached", FIRST)] * 3
    )

    committed_dirs = warehouse.table(SILVER, CUSTOMERS).folders()
    resumed_status = loads.resume_silver(spark, odd_source, target)
    assert (
        collect_statuses(resumed_status)
        == [("skipped", SECOND)] * 2 + [("loaded", SECOND)] * 4
    )
    assert warehouse.table(SILVER, CUSTOMERS).folders() == committed_dirs


def test_resume_raises_without_a_previous_load(spark, odd_source, target):
    with pytest.raises(LookupError):
        loads.resume_silver(spark, odd_source, target)


def test_multi_table_load_is_atomic(spark, target):
    warehouse = Warehouse(spark, target)
    load = LayerLoad.begin(warehouse, GOLD, FIRST)
    with pytest.raises(LoadFailedError):
        load.run([["a"], ["b"]], {"a": spark.range(1)}.pop, together=True)
    assert not warehouse.table(GOLD, "a").exists()
    statuses = loads.load_audit(spark, target).select("table_name", "status")
    assert dict(statuses.collect()) == {"a": "withheld", "b": "failed", None: "failed"}


def test_views_reflect_new_loads_without_being_redefined(
    spark, odd_source, tmp_path, target
):
    # Use more customers than the views have key ranges, and fan one out beyond the block size.
    large_tables = {
        CUSTOMERS: [customer(i * 7919 % 3001) for i in range(3_000)],
        LOCATIONS: [("K7", "DE")] * 70_000,
    }
    warehouse = Warehouse(spark, target)
    views = publish_views(warehouse)

    def assert_view_matches(source, name):
        assert_matches_sql(spark.table(views[name]), source, get_definition_sql(name))

    for source in (write_source(tmp_path, large_tables), odd_source):
        loads.refresh_silver(warehouse, Layers(spark, source).bronze, FIRST)
        parallel_map(partial(assert_view_matches, source), StarSchema._fields)

    assert publish_views(warehouse) == views
    assert_view_matches(odd_source, "dim_products")
