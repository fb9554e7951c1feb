"""The nightly pipeline: load CSV extracts into a star schema and run data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.operators.checks import run_checks
from starsmith.operators.cleansing import add_load_timestamp
from starsmith.operators.frames import union_with_label
from starsmith.plans.layers import Layers
from starsmith.plans.loads import refresh_bronze, refresh_gold, refresh_silver
from starsmith.plans.warehouse import CONTROL, GOLD, SILVER, Warehouse
from starsmith.quality.suites import gold_checks, silver_checks


def refresh_all_layers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
    csv_options: dict | None = None,
    paths: dict | None = None,
) -> DataFrame:
    """Load bronze, silver and gold from the CSV extracts in `source`, then run quality checks.

    Each layer is built from the previous layer's stored tables. A load error stops the run, but a
    failed check does not; check results are appended to control.quality_results. As a smoke test,
    returns line count, quantity and revenue by country, category and year from the new star schema.
    """
    warehouse = Warehouse(spark, target)
    load_time = load_time or warehouse.now()
    stored_layers = Layers(spark, warehouse.root, load_time)
    refresh_bronze(warehouse, source, load_time, csv_options, paths)
    refresh_silver(warehouse, stored_layers.bronze, load_time)
    refresh_gold(warehouse, warehouse.root, load_time)

    reports = {
        SILVER: run_checks(silver_checks(stored_layers)),
        GOLD: run_checks(gold_checks(stored_layers.star())),
    }
    results = add_load_timestamp(union_with_label("layer", reports), load_time)
    warehouse.table(CONTROL, "quality_results").append_rows(results.hint("rebalance"))

    facts = stored_layers.facts("country", "category")
    return facts.groupBy(
        "country", "category", F.year("order_date").alias("order_year")
    ).agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        total("sales_amount").alias("revenue"),
    )
