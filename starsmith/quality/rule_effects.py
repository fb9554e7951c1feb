"""Impact reports for validating a cleansing rule or reviewing it before a change.

Each job returns column_name, raw_value, cleansed_value (both cast to string) and row_count for the
values its rule changes. The jobs run the actual silver rules, so they cannot drift from a load.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.profiling import group_counts
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.silver import NAME_COLUMNS, cleanse
from starsmith.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
)


def altered_values(layers: Layers, table: str, *cols: str) -> DataFrame:
    """Return the values in `cols` that change between bronze and silver, with row counts."""
    raw_df = layers.bronze(table).withColumns(
        {f"raw_{col}": F.col(col) for col in cols}
    )
    stack_args = ", ".join(f"'{col}', string(raw_{col}), string({col})" for col in cols)
    unpivoted_df = cleanse(table, raw_df, layers.load_time).selectExpr(
        f"stack({len(cols)}, {stack_args}) AS (column_name, raw_value, cleansed_value)"
    )
    return group_counts(
        unpivoted_df.where("raw_value IS DISTINCT FROM cleansed_value"),
        unpivoted_df.columns,
    )


def trimmed_names(spark: SparkSession, source: str) -> DataFrame:
    """Report first and last names that have leading or trailing spaces trimmed."""
    return altered_values(Layers(spark, source), CUSTOMERS, *NAME_COLUMNS)


def decoded_codes(spark: SparkSession, source: str) -> DataFrame:
    """Report the label for each CRM code. Frequent codes that map to 'n/a' need a new mapping."""
    layers = Layers(spark, source)
    customers = altered_values(layers, CUSTOMERS, "cst_marital_status", "cst_gndr")
    return customers.unionByName(altered_values(layers, PRODUCTS, "prd_line"))


def unified_genders(spark: SparkSession, source: str) -> DataFrame:
    """Report ERP gender values that are standardized, with their replacements."""
    return altered_values(Layers(spark, source), DEMOGRAPHICS, "gen")


def standardized_countries(spark: SparkSession, source: str) -> DataFrame:
    """Report country codes and blanks that are standardized, with their replacements."""
    return altered_values(Layers(spark, source), LOCATIONS, "cntry")


def extracted_product_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Report the product number extracted from each raw key. Empty means the key was truncated."""
    return altered_values(Layers(spark, source), PRODUCTS, "prd_key")


def unprefixed_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Report customer ids in the ERP demographics that have their legacy prefix stripped."""
    return altered_values(Layers(spark, source), DEMOGRAPHICS, "cid")


def undashed_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Report customer ids in the ERP locations that have their dashes removed."""
    return altered_values(Layers(spark, source), LOCATIONS, "cid")


def filled_costs(spark: SparkSession, source: str) -> DataFrame:
    """Count product versions whose null cost is filled with 0, which overstates the margin."""
    return altered_values(Layers(spark, source), PRODUCTS, "prd_cost")


def truncated_start_times(spark: SparkSession, source: str) -> DataFrame:
    """Report raw product start timestamps and the dates they are truncated to."""
    return altered_values(Layers(spark, source), PRODUCTS, "prd_start_dt")


def converted_sales_dates(spark: SparkSession, source: str) -> DataFrame:
    """Report integer order, ship and due dates with their parsed date, or null if invalid."""
    return altered_values(Layers(spark, source), SALES, *SALES_DATES)


def blanked_birth_dates(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Report birth dates that are set to null because they are later than `load_time`."""
    return altered_values(Layers(spark, source, load_time), DEMOGRAPHICS, "bdate")


def repaired_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Report recomputed sales amounts, including negative ones that matched quantity x price."""
    return altered_values(Layers(spark, source), SALES, "sls_sales")


def repaired_prices(spark: SparkSession, source: str) -> DataFrame:
    """Report null, zero and negative unit prices that are recomputed from the sales amount."""
    return altered_values(Layers(spark, source), SALES, "sls_price")
