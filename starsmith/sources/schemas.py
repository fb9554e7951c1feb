"""Names and explicit schemas of the source and silver tables. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# Load order: CRM extracts first, then ERP extracts.
EXTRACTS_BY_SYSTEM = [
    [CUSTOMERS, PRODUCTS, SALES],
    [DEMOGRAPHICS, LOCATIONS, CATEGORIES],
]

CUSTOMER_FEED = "crm_cust_feed"
SALES_FEED = "crm_sales_feed"
EXTRACT_LINES = "extract_lines"

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE, _TIMESTAMP = DateType(), TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The six full extracts, with their columns in file order.
EXTRACT_SCHEMAS = {
    CUSTOMERS: _schema(
        cst_id=_BIGINT,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _schema(
        prd_id=_BIGINT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_TIMESTAMP,
        prd_end_dt=_TIMESTAMP,
    ),
    SALES: _schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    DEMOGRAPHICS: _schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    LOCATIONS: _schema(cid=_TEXT, cntry=_TEXT),
    CATEGORIES: _schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
}

# Cleansing changes the schema of only two tables. Repaired amounts and prices are 64-bit integers.
SILVER_SCHEMAS = {
    **EXTRACT_SCHEMAS,
    PRODUCTS: _schema(
        prd_id=_BIGINT,
        cat_id=_TEXT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_DATE,
        sls_ship_dt=_DATE,
        sls_due_dt=_DATE,
        sls_sales=_BIGINT,
        sls_quantity=_INT,
        sls_price=_BIGINT,
    ),
}

_CHANGE_FIELDS = _schema(
    change_id=_BIGINT, changed_at=_TIMESTAMP, change_type=_TEXT
).fields

# The full extracts plus the incremental sources: two change feeds and unparsed CSV lines.
SOURCE_SCHEMAS = {
    **EXTRACT_SCHEMAS,
    CUSTOMER_FEED: StructType(_CHANGE_FIELDS + EXTRACT_SCHEMAS[CUSTOMERS].fields),
    SALES_FEED: StructType(_CHANGE_FIELDS + EXTRACT_SCHEMAS[SALES].fields),
    EXTRACT_LINES: _schema(
        file_name=_TEXT, line_no=_BIGINT, source_table=_TEXT, line_text=_TEXT
    ),
}

CUSTOMER_COLUMNS = EXTRACT_SCHEMAS[CUSTOMERS].fieldNames()
SALES_COLUMNS = EXTRACT_SCHEMAS[SALES].fieldNames()
SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_MEASURES = ["sls_sales", "sls_quantity", "sls_price"]
ORDER_LINE_KEY = ["sls_ord_num", "sls_prd_key"]
