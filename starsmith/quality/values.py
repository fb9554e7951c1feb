"""Row-level data quality checks for whitespace, costs, dates, amounts and prices.

Several checks run on both bronze and silver to show which issues remain after cleansing.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.dates import truncate_to_date
from starsmith.functions.money import violates_amount_rule
from starsmith.functions.text import has_outer_space
from starsmith.operators import checks
from starsmith.operators.frames import union_with_label
from starsmith.operators.joins import balanced_join
from starsmith.operators.ordering import sort_rows
from starsmith.operators.percentiles import exact_percentiles
from starsmith.operators.profiling import distinct_values
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import BRONZE, SILVER
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    ORDER_LINE_KEY,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)
from starsmith.sources.staging import prepare_join_lookup

# The earliest plausible birth date in each layer.
MIN_BIRTH_DATES = {BRONZE: date(1926, 1, 1), SILVER: date(1924, 1, 1)}

# Raw name, key and code columns that should have no leading or trailing spaces.
WHITESPACE_CHECK_COLUMNS = {
    CUSTOMERS: ["cst_key", "cst_firstname", "cst_lastname", "cst_gndr"],
    PRODUCTS: ["prd_nm"],
    SALES: ["sls_ord_num"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}

DATES_AFTER_ORDER = ["sls_ship_dt", "sls_due_dt"]


def _check_bronze_and_silver(
    layers: Layers, table_name: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    tables = {BRONZE: layers.bronze(table_name), SILVER: layers.silver(table_name)}
    return union_with_label(
        "layer", {layer: check(df, layer) for layer, df in tables.items()}
    )


def check_whitespace(spark: SparkSession, source: str) -> DataFrame:
    """Return untrimmed raw names, keys and codes, with each value's padded side and row count."""
    layers = Layers(spark, source)
    values_by_table = {
        name: distinct_values(checks.check_whitespace(layers.bronze(name), cols), cols)
        for name, cols in WHITESPACE_CHECK_COLUMNS.items()
    }
    leading = has_outer_space("value", "leading")
    trailing = has_outer_space("value", "trailing")
    side = (
        F.when(leading & trailing, "both")
        .when(leading, "leading")
        .otherwise("trailing")
    )
    return (
        union_with_label("table_name", values_by_table)
        .where(leading | trailing)
        .select("table_name", "column_name", "value", side.alias("side"), "row_count")
    )


def check_non_negative(spark: SparkSession, source: str) -> DataFrame:
    """Return bronze and silver product versions with a null or negative cost."""

    def check(products_df: DataFrame, layer: str) -> DataFrame:
        violations_df = checks.check_non_negative(products_df, "prd_cost")
        return violations_df.select("prd_id", "prd_key", "prd_cost")

    return _check_bronze_and_silver(Layers(spark, source), PRODUCTS, check)


def check_validity_range(spark: SparkSession, source: str) -> DataFrame:
    """Return bronze and silver product versions whose end date precedes their start date.

    In silver, these are versions that were superseded on their start date.
    """

    def check(products_df: DataFrame, layer: str) -> DataFrame:
        return checks.check_validity_range(
            products_df, "prd_start_dt", "prd_end_dt"
        ).select(
            "prd_id",
            "prd_key",
            truncate_to_date("prd_start_dt").alias("start_date"),
            truncate_to_date("prd_end_dt").alias("end_date"),
        )

    return _check_bronze_and_silver(Layers(spark, source), PRODUCTS, check)


def check_int_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return zero or out-of-range raw order, ship and due dates, one row per line and column."""
    sales_df = Layers(spark, source).bronze(SALES)
    return checks.check_int_dates(sales_df, SALES_DATES, keep=ORDER_LINE_KEY)


def check_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Return cleansed order lines whose order date is after their ship or due date."""
    sales_df = Layers(spark, source).silver(SALES)
    return checks.check_date_order(sales_df, "sls_order_dt", DATES_AFTER_ORDER)


def check_amount_rule(spark: SparkSession, source: str) -> DataFrame:
    """Return bronze and silver sales measures that violate amount = quantity * price.

    Raw values may be negative if they are consistent; cleansed values must be positive.
    """

    def check(sales_df: DataFrame, layer: str) -> DataFrame:
        return checks.check_amount_rule(
            sales_df, *SALES_MEASURES, allow_negative=layer == BRONZE
        )

    return _check_bronze_and_silver(Layers(spark, source), SALES, check)


def unrepaired_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return cleansed order lines that still violate the amount rule.

    Rows are sorted by amount, quantity and price to group identical errors for fixing upstream.
    """
    sales_df = Layers(spark, source).silver(SALES)
    return sort_rows(
        sales_df.where(violates_amount_rule(*SALES_MEASURES)), SALES_MEASURES
    )


def check_date_bounds(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return bronze and silver birth dates after `load_time` or before the layer's minimum."""

    def check(demographics_df: DataFrame, layer: str) -> DataFrame:
        return checks.check_date_bounds(
            demographics_df, "bdate", MIN_BIRTH_DATES[layer], load_time
        )

    return _check_bronze_and_silver(
        Layers(spark, source, load_time), DEMOGRAPHICS, check
    )


def preview_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return invalid raw amounts and prices with their repaired values for review before a load."""
    return checks.preview_repairs(Layers(spark, source).bronze(SALES), *SALES_MEASURES)


def check_price_outliers(
    spark: SparkSession, source: str, *, factor: int = 3
) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their product's median.

    This catches typos that propagated to both price and amount, which pass the amount rule.
    """
    price = F.col("sls_price")
    median = F.col("median_price")
    sales_df = Layers(spark, source).sales_with("sls_prd_key")
    prices_df = sales_df.where(price > 0).select(
        *ORDER_LINE_KEY, "sls_order_dt", "sls_price"
    )
    medians_df = exact_percentiles(
        prices_df, ["sls_prd_key"], "sls_price", {"median_price": 50}
    )
    return balanced_join(
        prices_df, prepare_join_lookup(medians_df), ["sls_prd_key"]
    ).where((price > median * factor) | (price * factor < median))
