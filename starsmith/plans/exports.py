"""File exports for downstream tools outside the warehouse.

An export is a plain Parquet directory, `<warehouse>/exports/<name>`. Each run writes to a staging
directory and then renames it into place, so a failed write leaves the previous export intact.
Replaced exports are kept in `exports/_replaced` for a retention job.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.ordering import assign_surrogate_key
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import EXPORTS, Warehouse
from starsmith.session import shuffle_partitions
from starsmith.sources.files import Folder
from starsmith.sources.schemas import SALES, SALES_COLUMNS
from starsmith.sources.staging import parquet_writer, small_tasks_for

# Spark pads part file numbers to five digits; beyond that, names no longer sort in partition order.
MAX_SORTED_FILES = 100_000

SALES_SORT_COLUMNS = [
    "sls_order_dt",
    *(col for col in SALES_COLUMNS if col != "sls_order_dt"),
]
FLAT_FACT_COLUMNS = ["order_number", "order_date", "sales_amount", "quantity", "price"]
FLAT_ATTRIBUTES = [
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "gender",
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
]


def overwrite_export(
    warehouse: Warehouse, name: str, df: DataFrame, *partition_cols: str
) -> DataFrame:
    """Overwrite the named export with `df`, and return the data read back from storage."""
    spark = warehouse.spark
    path = warehouse.path(EXPORTS, name)
    run_id = uuid.uuid4().hex
    staging_path = warehouse.path(EXPORTS, f"_drafts/{name}-{run_id}")
    parquet_writer(df).partitionBy(*partition_cols).parquet(staging_path)
    if (current_export := Folder(spark, path)).exists():
        current_export.move_to(warehouse.path(EXPORTS, f"_replaced/{name}-{run_id}"))
    Folder(spark, staging_path).move_to(path)
    return spark.read.schema(df.schema).parquet(path)


def export_sorted_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export and return all cleansed order lines, sorted by order date with a gap-free line_key.

    Reading the files in name order yields ascending keys, so a consumer can stream them and verify
    completeness. The data is shuffled only once.
    """
    if shuffle_partitions(spark) > MAX_SORTED_FILES:
        raise ValueError(
            f"a sorted export needs at most {MAX_SORTED_FILES} shuffle partitions"
        )
    sales = Layers(spark, source).silver(SALES)
    sorted_sales = assign_surrogate_key(
        sales, "line_key", SALES_SORT_COLUMNS, keep_sorted=True
    )
    return overwrite_export(Warehouse(spark, target), "sorted_sales", sorted_sales)


def export_flat_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Export the star schema as one denormalized table for tools that cannot join.

    Partitioned by order year, with null dates in their own partition. Returns the exported rows.
    """
    facts = Layers(spark, source, load_time).facts(*FLAT_ATTRIBUTES)
    year = F.year("order_date")
    flat_sales = facts.select(
        *FLAT_FACT_COLUMNS, *FLAT_ATTRIBUTES, year.alias("order_year")
    )
    # Keep tasks small, because each one sorts its wide rows by year before writing them.
    with small_tasks_for(flat_sales):
        return overwrite_export(
            Warehouse(spark, target), "flat_sales", flat_sales, "order_year"
        )
