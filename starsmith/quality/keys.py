"""Primary key and uniqueness checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators import checks
from starsmith.operators.frames import union_with_label
from starsmith.operators.joins import ForeignKey, balanced_join
from starsmith.operators.profiling import group_counts
from starsmith.operators.versions import current_versions
from starsmith.plans.gold import customer_lookups, product_lookups
from starsmith.plans.layers import Layers
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    ORDER_LINE_KEY,
    PRODUCTS,
    SALES,
    SALES_COLUMNS,
)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
ERP_KEYS = {DEMOGRAPHICS: "cid", LOCATIONS: "cid", CATEGORIES: "id"}


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Return null or duplicate raw customer and product ids with their row counts."""
    layers = Layers(spark, source)
    violations = {
        name: checks.check_primary_key(layers.bronze(name), [key]).toDF(
            "key_value", "row_count"
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", violations)


def check_unique_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate (order, product) pairs in the raw sales.

    A distinct_rows of 1 indicates exact duplicates; a higher value indicates conflicting lines
    with the same key.
    """
    line_counts = group_counts(Layers(spark, source).bronze(SALES), SALES_COLUMNS)
    key_counts = line_counts.groupBy(*ORDER_LINE_KEY).agg(
        F.sum("row_count").alias("duplicate_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.where(F.col("duplicate_count") > 1)


def check_unique_customer_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return customer numbers shared by multiple ids, which all join to the same ERP data."""
    customers = Layers(spark, source).silver(CUSTOMERS).where(F.isnotnull("cst_key"))
    return checks.check_unique(customers, ["cst_key"])


def repeated_lookup_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate keys in the ERP lookup tables. Fix these to prevent join fan-out."""
    layers = Layers(spark, source)
    keys_by_table = {
        name: layers.silver(name).select(key).toDF("key_value")
        for name, key in ERP_KEYS.items()
    }
    all_keys = union_with_label("table_name", keys_by_table).dropna()
    return group_counts(all_keys, all_keys.columns, min_count=2)


def check_join_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Return customers and products with multiple dimension rows, and their order line counts.

    Surrogate keys are unique by construction, so this check is needed to detect revenue inflated
    by join fan-out. It only requires silver and can run before gold is built.
    """
    layers = Layers(spark, source)

    def find_fanout(
        df: DataFrame, lookups: list[ForeignKey], key: str, sales_column: str
    ) -> DataFrame:
        line_counts = group_counts(
            layers.bronze(SALES), [sales_column], name="sales_lines"
        )
        return (
            checks.check_join_fanout(df, lookups, key)
            .join(line_counts, F.col(key) == F.col(sales_column), "left")
            .select(
                F.col(key).cast("string").alias("business_key"),
                "row_count",
                "sales_lines",
            )
            .fillna({"sales_lines": 0})
        )

    erp_lookups = customer_lookups(
        layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)
    )
    category_lookups = product_lookups(layers.silver(CATEGORIES))
    products = current_versions(layers.silver(PRODUCTS), "prd_end_dt")
    violations = {
        "customers": find_fanout(
            layers.silver(CUSTOMERS), erp_lookups, "cst_id", "sls_cust_id"
        ),
        "products": find_fanout(products, category_lookups, "prd_key", "sls_prd_key"),
    }
    return union_with_label("dimension", violations)


def check_order_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose lines differ in customer or order date, treating null as a value.

    If all non-null values match, agreed_customer and agreed_date hold that value, which can
    safely be used to fill the nulls.
    """
    lines = Layers(spark, source).sales_with("sls_ord_num")

    def count_nulls(col: str) -> Column:
        return F.count_if(F.isnull(col))

    def get_value_if_unique(col: str) -> Column:
        return F.when(F.count_distinct(col) == 1, F.min(col))

    def is_inconsistent(col: str) -> Column:
        is_partly_null = F.count(col).between(1, F.count("*") - 1)
        return (F.min(col) < F.max(col)) | is_partly_null

    # Two distinct counts triple the input rows, so filter to the few inconsistent orders first.
    order_flags = lines.groupBy("sls_ord_num").agg(
        (is_inconsistent("sls_cust_id") | is_inconsistent("sls_order_dt")).alias(
            "varies"
        )
    )
    inconsistent_lines = balanced_join(
        lines, order_flags.where("varies"), ["sls_ord_num"], "left_semi"
    )
    return inconsistent_lines.groupBy("sls_ord_num").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
        F.count_distinct("sls_order_dt").alias("date_count"),
        count_nulls("sls_cust_id").alias("lines_without_customer"),
        count_nulls("sls_order_dt").alias("lines_without_date"),
        get_value_if_unique("sls_cust_id").alias("agreed_customer"),
        get_value_if_unique("sls_order_dt").alias("agreed_date"),
    )
