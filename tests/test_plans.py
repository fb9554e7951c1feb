"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from starsmith.jobs import discover_jobs
from starsmith.plans.views import publish_views
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.schemas import SALES
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    max_partition_fraction,
    get_physical_plan,
    make_sale,
    write_source,
)

JOBS = discover_jobs()


def find_shuffles(df):
    return re.findall(r"Exchange (hash|range|Single)", get_physical_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "silver_sales",
        "silver_demographics",
        "silver_locations",
        "check_int_dates",
        "fact_sales",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny_source, name):
    assert find_shuffles(JOBS[name](spark, tiny_source)) == []


def test_customers_are_partially_aggregated_before_single_shuffle(spark, tiny_source):
    customers_df = JOBS["silver_customers"](spark, tiny_source)
    assert find_shuffles(customers_df) == ["hash"]
    assert "partial_max" in get_physical_plan(customers_df)
    assert "PushedFilters: [IsNotNull(cst_id)]" in get_physical_plan(customers_df)


def test_dimension_joins_read_only_join_keys_and_skip_cleansing(spark, tiny_source):
    plan = get_physical_plan(JOBS["product_year_over_year"](spark, tiny_source))
    assert "ReadSchema: struct<prd_key:string>" in plan
    assert "_finalist" not in plan and "sls_ship_dt" not in plan


def test_fact_view_handles_customer_skew_without_aqe(no_broadcast, tmp_path, target):
    tables = generate_edge_case_tables() | {
        SALES: [make_sale(f"O{i}", f"P{i}") for i in range(2_000)]
    }
    views = publish_views(Warehouse(no_broadcast, target))
    JOBS["load_silver"](no_broadcast, write_source(tmp_path, tables), target)
    assert max_partition_fraction(no_broadcast.table(views["fact_sales"])) < 0.5


def test_top_products_apply_window_group_limit_before_shuffle(spark, tiny_source):
    plan = get_physical_plan(JOBS["top_products_per_category"](spark, tiny_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "find_unsold_products",
        "find_unlinked_sales",
        "margin_at_order_date",
        "fact_sales",
    ],
)
def test_plans_avoid_broadcast_cartesian_python_and_single_partition_operators(
    no_broadcast, tiny_source, name
):
    plan = get_physical_plan(JOBS[name](no_broadcast, tiny_source))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
