"""Referential integrity checks and suggested fixes for unmatched keys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.operators import checks
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.frames import union_with_label
from starsmith.operators.joins import (
    ForeignKey,
    balanced_join,
    missing_from_all,
    missing_from_any,
    not_in,
)
from starsmith.operators.profiling import group_counts
from starsmith.operators.spelling import find_nearest_matches
from starsmith.plans.gold import StarSchema
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.silver import demographics_customer_number
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.sources.staging import stage

# Relationships between silver tables: name -> ((left table, column), (right table, column)).
MODEL_LINKS = {
    "category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "product": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "customer": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
    "demographics": ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "location": ((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
}


def dimension_links(star: StarSchema) -> dict[str, ForeignKey]:
    """Return the fact table's two foreign keys, keyed by the name of their violation flag."""
    return {
        "missing_customer": ForeignKey(
            "customer_key", star.dim_customers, "customer_key"
        ),
        "missing_product": ForeignKey("product_key", star.dim_products, "product_key"),
    }


def unlinked_sales(layers: Layers) -> DataFrame:
    """Run the `find_unlinked_sales` check on the given layers."""
    return missing_from_all(
        layers.bronze(SALES), [layers.known_product(), layers.known_customer()]
    )


def unmatched_customers(layers: Layers) -> DataFrame:
    """Run the `find_unmatched_customers` check on the given layers."""
    demographics = layers.bronze(DEMOGRAPHICS).withColumn(
        "cid", demographics_customer_number()
    )
    return not_in(demographics, "cid", layers.silver(CUSTOMERS), "cst_key")


def check_fact_links(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return fact rows missing a customer or a product match, which an inner join would drop."""
    star = Layers(spark, source, load_time).star(read_often=True)
    return missing_from_any(star.fact_sales, dimension_links(star))


def find_unsold_products(spark: SparkSession, source: str) -> DataFrame:
    """Return product versions whose product number does not appear in any order line.

    Follows SQL NOT IN semantics: a single line with a null product key makes the result empty.
    `compare_key_domains` ignores such lines instead.
    """
    layers = Layers(spark, source)
    return not_in(
        layers.silver(PRODUCTS), "prd_key", layers.bronze(SALES), "sls_prd_key"
    )


def find_unlinked_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return raw order lines whose product and customer keys are both non-null and unmatched."""
    return unlinked_sales(Layers(spark, source))


def find_unmatched_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return ERP demographics whose id, minus its legacy prefix, is NOT IN CRM customer numbers."""
    return unmatched_customers(Layers(spark, source))


def find_unused_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return categories that no product version uses (NOT IN semantics), e.g. mistyped ids."""
    layers = Layers(spark, source)
    return not_in(layers.silver(CATEGORIES), "id", layers.silver(PRODUCTS), "cat_id")


def _erp_links(layers: Layers) -> dict[str, ForeignKey]:
    tables = {"missing_demographics": DEMOGRAPHICS, "missing_location": LOCATIONS}
    return {
        flag: ForeignKey("cst_key", drop_null_keys(layers.silver(name), ["cid"]), "cid")
        for flag, name in tables.items()
    }


def find_customers_unknown_to_erp(spark: SparkSession, source: str) -> DataFrame:
    """Return CRM customers missing from both ERP tables, which suggests a wrong customer number."""
    layers = Layers(spark, source)
    return missing_from_all(layers.silver(CUSTOMERS), list(_erp_links(layers).values()))


def find_incomplete_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return CRM customers missing demographics or a location, with a flag for each."""
    layers = Layers(spark, source)
    return missing_from_any(layers.silver(CUSTOMERS), _erp_links(layers))


def compare_key_domains(spark: SparkSession, source: str) -> DataFrame:
    """Return the join keys found on only one side of each relationship between silver tables."""
    layers = Layers(spark, source)
    unmatched_keys = {
        relationship: checks.compare_key_domains(
            *(layers.silver(name).select(col) for name, col in sides)
        )
        for relationship, sides in MODEL_LINKS.items()
    }
    return union_with_label("link", unmatched_keys)


def suggest_product_key_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest product number for each unmatched product key in the sales.

    distance is 0 if only case or leading/trailing spaces differ, and 1 for a single typo. A
    suggestion is safe to apply if candidate_count is 1; line_count is how many lines it would fix.
    """
    layers = Layers(spark, source)
    product_keys = layers.silver(PRODUCTS).select("prd_key")
    sales = drop_null_keys(layers.bronze(SALES), ["sls_prd_key"])
    line_counts = group_counts(sales, ["sls_prd_key"], name="line_count")
    unmatched_keys = balanced_join(
        line_counts, product_keys.toDF("sls_prd_key"), ["sls_prd_key"], "left_anti"
    )
    suggestions = find_nearest_matches(
        stage(unmatched_keys), "sls_prd_key", product_keys, "prd_key"
    )
    return suggestions.withColumnRenamed("suggestion", "suggested_number")
