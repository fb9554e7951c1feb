"""Cleansing rules that transform each raw extract into its silver table.

The functions are pure and pass extra columns through, so the same rules apply to full loads,
change feeds and streams.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.dates import null_future_dates, truncate_to_date
from starsmith.functions.money import repair_amount, repair_unit_price
from starsmith.functions.text import (
    decode_codes,
    remove_separator,
    standardize_values,
    strip_prefix,
    map_synonyms,
)
from starsmith.operators.cleansing import (
    convert_int_dates,
    drop_null_keys,
    fill_missing,
    split_composite_key,
    trim_columns,
)
from starsmith.operators.versions import derive_validity, latest_per_key
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)

# Mappings between source system codes or spellings and their standard labels.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
GENDER_SPELLINGS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY_SPELLINGS = {"United States": ["US", "USA"], "Germany": ["DE"]}

# Key formats: the ERP's legacy prefix, and (start position, length) of each product key part.
LEGACY_ID_PREFIX = "NAS"
PRODUCT_KEY_PARTS = {"cat_id": (1, 5), "prd_key": (7, None)}

NAME_COLUMNS = ["cst_firstname", "cst_lastname"]
CUSTOMER_TIE_BREAK = ["cst_key", *NAME_COLUMNS, "cst_marital_status", "cst_gndr"]
VERSION_TIE_BREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line"]


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels, without dropping any records."""
    return trim_columns(customers, NAME_COLUMNS).withColumns(
        {
            "cst_marital_status": decode_codes(
                "cst_marital_status", MARITAL_STATUS_CODES
            ),
            "cst_gndr": decode_codes("cst_gndr", GENDER_CODES),
        }
    )


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id, dropping records with a null id."""
    valid_df = drop_null_keys(raw, ["cst_id"])
    return latest_per_key(valid_df, ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by id and standardise them."""
    return standardize_customers(latest_customer_records(raw))


def split_product_key(raw: DataFrame) -> DataFrame:
    """Split prd_key into cat_id, in the ERP's format, and the product number."""
    split_df = split_composite_key(raw, "prd_key", PRODUCT_KEY_PARTS)
    return split_df.withColumn("cat_id", F.translate("cat_id", "-", "_"))


def silver_products(raw: DataFrame) -> DataFrame:
    """Standardise each product version and derive its end date from the next version's start.

    The source's end dates are unreliable and are discarded. Versions are partitioned by the full
    raw key, so a product that moves to another category has a current version in both.
    """
    versions = derive_validity(
        raw, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIE_BREAK
    )
    cleansed = fill_missing(split_product_key(versions), {"prd_cost": 0}).withColumns(
        {
            "prd_line": decode_codes("prd_line", PRODUCT_LINE_CODES),
            "prd_start_dt": truncate_to_date("prd_start_dt"),
        }
    )
    return cleansed.select(
        "prd_id", "cat_id", *(col for col in raw.columns if col != "prd_id")
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parse each order line's integer dates and repair its amount and price from the raw values."""
    repairs = {
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_price": repair_unit_price(*SALES_MEASURES),
    }
    return convert_int_dates(raw, SALES_DATES).withColumns(repairs)


def demographics_customer_number() -> Column:
    """Derive the CRM customer number by stripping the legacy prefix from a demographics id."""
    return strip_prefix("cid", LEGACY_ID_PREFIX)


def silver_demographics(raw: DataFrame, load_time: datetime) -> DataFrame:
    """Convert ids to the CRM format, set future birth dates to null and standardise gender."""
    return raw.withColumns(
        {
            "cid": demographics_customer_number(),
            "bdate": null_future_dates("bdate", load_time),
            "gen": map_synonyms("gen", GENDER_SPELLINGS),
        }
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Convert ids to the CRM format and map country codes to names."""
    return raw.withColumns(
        {
            "cid": remove_separator("cid", "-"),
            "cntry": standardize_values("cntry", COUNTRY_SPELLINGS),
        }
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """Return the category lookup unchanged. The ERP owns it, so issues are reported, not fixed."""
    return raw


def cleanse(name: str, raw: DataFrame, load_time: datetime) -> DataFrame:
    """Apply the cleansing rules for the extract `name`."""
    rules = {
        CUSTOMERS: silver_customers,
        PRODUCTS: silver_products,
        SALES: silver_sales,
        DEMOGRAPHICS: lambda df: silver_demographics(df, load_time),
        LOCATIONS: silver_locations,
        CATEGORIES: silver_categories,
    }
    return rules[name](raw)
