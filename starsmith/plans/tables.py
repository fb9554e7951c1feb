"""Read-only jobs that each return one silver or gold table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record per CRM customer, with names trimmed and codes mapped to labels."""
    return Layers(spark, source).silver(CUSTOMERS)


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    """Return all product versions with category id, product number and derived validity period."""
    return Layers(spark, source).silver(PRODUCTS)


def silver_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and prices."""
    return Layers(spark, source).silver(SALES)


def silver_demographics(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return ERP birth dates and genders by CRM customer number, with future dates set to null."""
    return Layers(spark, source, load_time).silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return ERP countries by CRM customer number, with country codes mapped to names."""
    return Layers(spark, source).silver(LOCATIONS)


def silver_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the ERP category lookup unchanged."""
    return Layers(spark, source).silver(CATEGORIES)


def dim_customers(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the customer dimension: CRM customers enriched with ERP demographics and country.

    Surrogate keys are assigned in customer id order.
    """
    return Layers(spark, source, load_time).dimension(DIM_CUSTOMERS)


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension: current product versions with their categories.

    Surrogate keys are assigned in start date order.
    """
    return Layers(spark, source).dimension(DIM_PRODUCTS)


def fact_sales(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the sales fact: cleansed order lines with product and customer surrogate keys."""
    return Layers(spark, source, load_time).star().fact_sales
