"""Build the star schema (two dimensions and a fact table) from the silver tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from starsmith.functions.text import coalesce_known
from starsmith.operators.cleansing import project_rename
from starsmith.operators.joins import ForeignKey, enrich_left, resolve_dimension_keys
from starsmith.operators.lookups import Materializer
from starsmith.operators.ordering import assign_surrogate_key
from starsmith.operators.versions import current_versions


class Dimension(NamedTuple):
    """A dimension definition: its name, keys, sales join column, sort order and column mapping."""

    name: str
    key: str
    natural_key: str
    sales_column: str
    numbered_by: list[str]
    business_names: dict[str, str]

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key."""
        return list(self.business_names.values())

    @property
    def order(self) -> list[str]:
        """Sort order for surrogate key assignment. Other attributes break ties for determinism."""
        return self.numbered_by + [
            col for col in self.attributes if col not in self.numbered_by
        ]


# The published model: silver columns mapped to their business names, in gold column order.
DIM_CUSTOMERS = Dimension(
    name="dim_customers",
    key="customer_key",
    natural_key="customer_id",
    sales_column="sls_cust_id",
    numbered_by=["customer_id"],
    business_names={
        "cst_id": "customer_id",
        "cst_key": "customer_number",
        "cst_firstname": "first_name",
        "cst_lastname": "last_name",
        "cntry": "country",
        "cst_marital_status": "marital_status",
        "resolved_gender": "gender",
        "bdate": "birthdate",
        "cst_create_date": "create_date",
    },
)
DIM_PRODUCTS = Dimension(
    name="dim_products",
    key="product_key",
    natural_key="product_number",
    sales_column="sls_prd_key",
    numbered_by=["start_date", "product_number"],
    business_names={
        "prd_id": "product_id",
        "prd_key": "product_number",
        "prd_nm": "product_name",
        "cat_id": "category_id",
        "cat": "category",
        "subcat": "subcategory",
        "maintenance": "maintenance",
        "prd_cost": "cost",
        "prd_line": "product_line",
        "prd_start_dt": "start_date",
    },
)
FACT_SALES = "fact_sales"
FACT_BUSINESS_NAMES = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

DIMENSIONS = (DIM_PRODUCTS, DIM_CUSTOMERS)


class StarSchema(NamedTuple):
    """Gold tables with mutually consistent surrogate keys."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def resolved_gender() -> Column:
    """Return the gender from the CRM (the system of record), falling back to the ERP if unknown."""
    return coalesce_known(["cst_gndr", "gen"])


def customer_lookups(demographics: DataFrame, locations: DataFrame) -> list[ForeignKey]:
    """Return the foreign keys from CRM customers to ERP demographics and locations."""
    return [
        ForeignKey("cst_key", demographics, "cid"),
        ForeignKey("cst_key", locations, "cid"),
    ]


def product_lookups(categories: DataFrame) -> list[ForeignKey]:
    """Return the foreign key from product versions to categories."""
    return [ForeignKey("cat_id", categories, "id")]


def integrate_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    normalize: bool = False,
) -> DataFrame:
    """Build the customer dimension without surrogate keys. Duplicate ERP ids cause join fan-out.

    With `normalize`, customer numbers match regardless of case and trailing spaces.
    """
    joined_df = enrich_left(
        customers, customer_lookups(demographics, locations), normalize
    )
    resolved_df = joined_df.withColumn("resolved_gender", resolved_gender())
    return project_rename(resolved_df, DIM_CUSTOMERS.business_names)


def integrate_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without surrogate keys: current versions joined to categories."""
    current_products = current_versions(products, "prd_end_dt")
    joined_df = enrich_left(current_products, product_lookups(categories))
    return project_rename(joined_df, DIM_PRODUCTS.business_names)


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension, assigning surrogate keys from 1 in customer id order."""
    integrated_df = integrate_customers(customers, demographics, locations)
    return assign_surrogate_key(integrated_df, DIM_CUSTOMERS.key, DIM_CUSTOMERS.order)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, with surrogate keys from 1 by start date and product number."""
    integrated_df = integrate_products(products, categories)
    return assign_surrogate_key(integrated_df, DIM_PRODUCTS.key, DIM_PRODUCTS.order)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    normalize: bool = False,
    keep: Materializer | None = None,
) -> DataFrame:
    """Build the sales fact table, replacing natural keys with the dimensions' surrogate keys.

    No order line is dropped: an unmatched product or customer gets a null key. With `normalize`,
    product numbers match regardless of case and trailing spaces. See `enrich_left` for `keep`.
    """
    foreign_keys = {
        dim.key: ForeignKey(dim.sales_column, dim_df, dim.natural_key)
        for dim, dim_df in [(DIM_PRODUCTS, products), (DIM_CUSTOMERS, customers)]
    }
    resolved_df = resolve_dimension_keys(sales, foreign_keys, normalize, keep)
    return project_rename(resolved_df, FACT_BUSINESS_NAMES)
