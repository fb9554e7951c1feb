"""Shared helpers for reports and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import GOLD, Warehouse
from starsmith.sources.schemas import CUSTOMERS, PRODUCTS
from starsmith.sources.staging import fits_broadcast, stage_summary


def publish_report(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a report table in the gold layer, register it for SQL queries, and return it."""
    table = warehouse.table(GOLD, name)
    table.full_refresh(df)
    warehouse.define_tables(GOLD, {name: df.schema})
    return table.read()


def build_fact_aggregates(distinct_counts: Mapping[str, str]) -> list[Column]:
    """Build fact table aggregates: the named distinct counts, followed by quantity and revenue."""
    return [
        *(F.count_distinct(col).alias(name) for name, col in distinct_counts.items()),
        total("quantity").alias("quantity"),
        total("sales_amount").alias("revenue"),
    ]


def aggregate_customer_periods(layers: Layers, period: Column) -> DataFrame:
    """Aggregate line_count and revenue by known customer_id and `period`.

    `period` is an expression over sls_order_dt. Each customer has at most one row per calendar
    period regardless of order volume, so downstream joins and windows by customer are skew-safe.
    """
    order_lines = layers.sales_with("sls_cust_id", "sls_order_dt")
    period_totals = order_lines.groupBy(
        F.col("sls_cust_id").alias("customer_id"), period
    ).agg(F.count("*").alias("line_count"), total("sls_sales").alias("revenue"))
    return filter_known_customers(period_totals, layers)


def filter_known_customers(summary: DataFrame, layers: Layers) -> DataFrame:
    """Keep rows whose customer_id exists in silver. Expects few rows per customer.

    The summary is materialized first. Otherwise Spark would push the join below the aggregation
    and shuffle all of a customer's order lines to one task. A large customer table gets a
    sort-merge join hint, because its ids compress so well that Spark would broadcast millions of
    them.
    """
    customers = layers.silver(CUSTOMERS)
    known_ids = customers.select(F.col("cst_id").alias("customer_id"))
    if not fits_broadcast(customers):
        known_ids = known_ids.hint("merge")
    return stage_summary(summary).join(known_ids, "customer_id", "left_semi")


def filter_known_products(summary: DataFrame, layers: Layers) -> DataFrame:
    """Keep rows whose product_number exists in silver. Expects few rows per product."""
    known_keys = (
        layers.silver(PRODUCTS)
        .select(F.col("prd_key").alias("product_number"))
        .distinct()
    )
    return summary.join(known_keys, "product_number", "left_semi")
