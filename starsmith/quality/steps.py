"""Individual bronze-to-gold transformation steps, for debugging unexpected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.joins import ForeignKey, enrich_left
from starsmith.operators.ordering import assign_surrogate_key
from starsmith.operators.versions import current_versions
from starsmith.plans import gold
from starsmith.plans.layers import Layers
from starsmith.plans.silver import latest_customer_records, silver_products
from starsmith.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def identified_customer_records(spark: SparkSession, source: str) -> DataFrame:
    """Return raw customer records with a non-null id, which are the input to deduplication."""
    return drop_null_keys(Layers(spark, source).bronze(CUSTOMERS), ["cst_id"])


def surviving_customer_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw record that deduplication retains for each customer."""
    return latest_customer_records(Layers(spark, source).bronze(CUSTOMERS))


def rebuilt_end_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each product version's recomputed end date alongside its source end date.

    If only the source end date is set, the product is discontinued but still treated as current.
    """
    raw_df = (
        Layers(spark, source)
        .bronze(PRODUCTS)
        .withColumn("source_end_dt", F.col("prd_end_dt"))
    )
    return silver_products(raw_df).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "source_end_dt", "prd_end_dt"
    )


def current_product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return cleansed product versions with no end date, which feed the product dimension."""
    return current_versions(Layers(spark, source).silver(PRODUCTS), "prd_end_dt")


def genders_taken_from_erp(spark: SparkSession, source: str) -> DataFrame:
    """Return customers whose gender is missing in the CRM and filled from the ERP."""
    layers = Layers(spark, source)
    erp_lookup = ForeignKey("cst_key", layers.silver(DEMOGRAPHICS), "cid")
    return (
        enrich_left(layers.silver(CUSTOMERS), [erp_lookup])
        .withColumn("gender", gold.resolved_gender())
        .where(F.col("gender") != F.col("cst_gndr"))
        .select("cst_id", "cst_key", "gender")
    )


def sales_under_business_names(spark: SparkSession, source: str) -> DataFrame:
    """Return cleansed lines with fact table column names, before key lookups can cause fan-out."""
    return Layers(spark, source).named_lines()


def loosely_matched_customers(spark: SparkSession, source: str) -> DataFrame:
    """Build customer dimension rows, ignoring case and trailing spaces in the join keys.

    Many SQL databases compare strings this way, so this is the result they would produce.
    """
    tables = map(Layers(spark, source).silver, [CUSTOMERS, DEMOGRAPHICS, LOCATIONS])
    return gold.integrate_customers(*tables, normalize=True)


def loosely_matched_facts(spark: SparkSession, source: str) -> DataFrame:
    """Build the sales fact, ignoring case and trailing spaces when joining on product number."""
    layers = Layers(spark, source)
    products, customers = layers.dimensions()
    return gold.fact_sales(layers.silver(SALES), products, customers, normalize=True)


def numbered_product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return current and expired product versions with a gap-free version_key in start date order.

    prd_id can be null or duplicated, so use version_key to identify a version uniquely.
    """
    versions = Layers(spark, source).silver(PRODUCTS)
    leading_cols = ["prd_start_dt", "prd_key"]
    sort_cols = leading_cols + [
        col for col in versions.columns if col not in leading_cols
    ]
    return assign_surrogate_key(versions, "version_key", sort_cols)
