"""Data profiling and reconciliation across source systems and layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import any_null, total
from starsmith.functions.dates import month_start
from starsmith.operators import profiling
from starsmith.operators.frames import union_all, union_with_label
from starsmith.plans.gold import DIM_PRODUCTS, resolved_gender
from starsmith.plans.layers import Layers
from starsmith.plans.silver import silver_sales
from starsmith.plans.warehouse import BRONZE, SILVER
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.sources.staging import stage_summary

CODED_COLUMNS = {
    CUSTOMERS: ["cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_line"],
    DEMOGRAPHICS: ["gen"],
    LOCATIONS: ["cntry"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}


def distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for each categorical column in bronze and silver.

    Useful for early detection of new spellings in a source system.
    """
    layers = Layers(spark, source)
    values_by_layer = {
        layer: union_with_label(
            "table_name",
            {
                name: profiling.unpivot_columns(read(name), cols)
                for name, cols in CODED_COLUMNS.items()
            },
        )
        for layer, read in {BRONZE: layers.bronze, SILVER: layers.silver}.items()
    }
    all_values = union_with_label("layer", values_by_layer)
    return profiling.group_counts(all_values, all_values.columns)


def product_assortment(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct (category, subcategory, product line) combinations of current products."""
    cols = ["category", "subcategory", "product_line"]
    return profiling.distinct_rows(
        Layers(spark, source).dimension(DIM_PRODUCTS, cols), cols
    )


def layer_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each bronze and silver table, labelled `<layer>.<table>`."""
    layers = Layers(spark, source)
    tables = {
        f"{layer}.{name}": read(name)
        for layer, read in {BRONZE: layers.bronze, SILVER: layers.silver}.items()
        for name in EXTRACT_SCHEMAS
    }
    return profiling.row_counts(tables)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw column: null count, distinct count, range, mode and text anomalies."""
    layers = Layers(spark, source)
    tables = {name: layers.bronze(name) for name in EXTRACT_SCHEMAS}
    return stage_summary(profiling.profile_columns(tables).drop("text_length"))


def reconcile_sources(spark: SparkSession, source: str) -> DataFrame:
    """Count each (CRM gender, ERP gender) pair and show the gender the dimension resolves it to.

    A null erp_gender means the customer has no ERP match. Both sides are pre-aggregated, so
    duplicate customer numbers multiply the counts instead of fanning out the join.
    """
    layers = Layers(spark, source)
    crm_counts = profiling.group_counts(
        layers.silver(CUSTOMERS), ["cst_key", "cst_gndr"], name="in_crm"
    )
    erp_counts = profiling.group_counts(
        layers.silver(DEMOGRAPHICS), ["cid", "gen"], name="in_erp"
    )
    pair_count = F.col("in_crm") * F.coalesce("in_erp", F.lit(1))
    return (
        crm_counts.join(erp_counts, F.col("cst_key") == F.col("cid"), "left")
        .groupBy("cst_gndr", "gen", resolved_gender())
        .agg(F.sum(pair_count))
        .toDF("crm_gender", "erp_gender", "resolved_gender", "pair_count")
    )


def reconcile_layers(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile line counts and revenue by order month across bronze, silver and gold.

    Repairs explain bronze-to-silver differences; duplicate dimension rows explain silver-to-gold
    differences. unlinked_amount is the gold revenue missing a product or a customer match.
    """
    layers = Layers(spark, source)
    amount_and_price = F.struct("sls_sales", "sls_price")
    line_metrics = silver_sales(
        layers.bronze(SALES).withColumn("raw", amount_and_price)
    ).select(
        month_start("sls_order_dt").alias("order_month"),
        F.lit(1).alias("bronze_lines"),
        F.col("raw.sls_sales").alias("bronze_amount"),
        F.col("sls_sales").alias("silver_amount"),
        (F.col("raw") != amount_and_price).cast("int").alias("repaired_lines"),
    )
    natural_keys = ["product_number", "customer_id"]
    fact_metrics = layers.facts(*natural_keys).select(
        month_start("order_date").alias("order_month"),
        F.lit(1).alias("gold_lines"),
        F.col("sales_amount").alias("gold_amount"),
        F.when(any_null(natural_keys), F.col("sales_amount")).alias("unlinked_amount"),
    )
    metrics = union_all([line_metrics, fact_metrics])
    return metrics.groupBy("order_month").agg(
        *(total(col).alias(col) for col in metrics.columns[1:])
    )
