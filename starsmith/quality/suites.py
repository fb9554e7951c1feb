"""Standard data quality suites for each layer, and reports with one summary row per check."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import any_of, total
from starsmith.functions.money import violates_amount_rule
from starsmith.operators.checks import (
    Check,
    any_has_outer_space,
    is_after_any,
    is_invalid_int_date,
    is_null_or_negative,
    is_out_of_bounds,
    run_checks,
)
from starsmith.operators.joins import flag_missing_keys
from starsmith.operators.profiling import group_counts
from starsmith.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    Dimension,
    StarSchema,
)
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import BRONZE, SILVER
from starsmith.quality.links import dimension_links, unlinked_sales, unmatched_customers
from starsmith.quality.values import (
    DATES_AFTER_ORDER,
    MIN_BIRTH_DATES,
    WHITESPACE_CHECK_COLUMNS,
)
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
)

_REPORT_COLUMNS = ["check_no", "table_name", "result_rows", "passed"]


class _TableChecks:
    """Factory for the common checks that the suites run on a table."""

    def __init__(self, name: str, df: DataFrame):
        self.name = name
        self.rows = df

    def no_row(self, title: str, is_violation: Column) -> Check:
        return Check(self.name, title, self.rows, is_violation)

    def unspaced(self, *cols: str) -> Check:
        return self.no_row(
            f"outer spaces in {', '.join(cols)}", any_has_outer_space(cols)
        )

    def primary_key(self, col: str) -> Check:
        return Check(
            self.name, f"null or repeated {col}", self.rows, keys=[col], primary=True
        )

    def domain(self, col: str) -> Check:
        return Check(self.name, f"values of {col}", self.rows, keys=[col], listing=True)

    def amount_rule(self, allow_negative: bool) -> Check:
        title = "amount is not quantity x price"
        is_violation = violates_amount_rule(*SALES_MEASURES, allow_negative)
        return Check(self.name, title, self.rows, is_violation, keys=SALES_MEASURES)

    def birth_dates(self, layer: str, load_time: datetime) -> Check:
        is_violation = is_out_of_bounds("bdate", MIN_BIRTH_DATES[layer], load_time)
        return Check(
            self.name,
            "implausible birth dates",
            self.rows,
            is_violation,
            keys=["bdate"],
        )


def bronze_checks(layers: Layers) -> list[Check]:
    """Build the pre-cleansing checks. Violations are expected; a sudden spike signals a problem."""
    customers, sales, demographics, categories = (
        _TableChecks(name, layers.bronze(name))
        for name in (CUSTOMERS, SALES, DEMOGRAPHICS, CATEGORIES)
    )
    return [
        customers.primary_key("cst_id"),
        customers.unspaced("cst_firstname"),
        customers.unspaced("cst_lastname"),
        customers.unspaced("cst_gndr"),
        sales.unspaced("sls_ord_num"),
        Check(SALES, "unknown product and customer", unlinked_sales(layers)),
        sales.no_row("order date out of range", is_invalid_int_date("sls_order_dt")),
        sales.amount_rule(allow_negative=True),
        Check(DEMOGRAPHICS, "customer not in the CRM", unmatched_customers(layers)),
        demographics.birth_dates(BRONZE, layers.load_time),
        categories.unspaced(*WHITESPACE_CHECK_COLUMNS[CATEGORIES]),
    ]


def silver_checks(layers: Layers) -> list[Check]:
    """Build the post-cleansing checks. Violations are issues that no cleansing rule fixes."""
    customers, products, sales, demographics, locations, categories = (
        _TableChecks(name, layers.silver(name))
        for name in (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    )
    # Cleansing converts malformed dates to null, so they can only be counted in bronze.
    raw_sales = _TableChecks(SALES, layers.bronze(SALES))
    return [
        customers.primary_key("cst_id"),
        customers.unspaced("cst_key"),
        customers.domain("cst_marital_status"),
        products.primary_key("prd_id"),
        products.unspaced("prd_nm"),
        products.no_row("null or negative cost", is_null_or_negative("prd_cost")),
        products.domain("prd_line"),
        products.no_row(
            "ends before it starts", is_after_any("prd_start_dt", ["prd_end_dt"])
        ),
        raw_sales.no_row("due date out of range", is_invalid_int_date("sls_due_dt")),
        sales.no_row(
            "dates out of order", is_after_any("sls_order_dt", DATES_AFTER_ORDER)
        ),
        sales.amount_rule(allow_negative=False),
        demographics.birth_dates(SILVER, layers.load_time),
        demographics.domain("gen"),
        locations.domain("cntry"),
        categories.unspaced(*WHITESPACE_CHECK_COLUMNS[CATEGORIES]),
        categories.domain("maintenance"),
    ]


def gold_checks(star: StarSchema) -> list[Check]:
    """Build the surrogate key uniqueness and referential integrity checks that reports rely on."""

    def build_unique_key_check(dimension: Dimension, df: DataFrame) -> Check:
        key_counts = group_counts(df, [dimension.key])
        row_count = F.col("row_count")
        return Check(
            dimension.name,
            "repeated keys",
            key_counts,
            row_count > 1,
            table_rows=total(row_count),
        )

    foreign_keys = dimension_links(star)
    facts = flag_missing_keys(star.fact_sales, foreign_keys)
    is_orphan = any_of(map(F.col, foreign_keys))
    return [
        build_unique_key_check(DIM_CUSTOMERS, star.dim_customers),
        build_unique_key_check(DIM_PRODUCTS, star.dim_products),
        Check(
            FACT_SALES,
            "no customer or no product",
            facts,
            is_orphan,
            table_rows=F.count("*"),
        ),
    ]


def bronze_quality_report(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the violation count for each of the eleven checks on the raw extracts."""
    return run_checks(bronze_checks(Layers(spark, source, load_time))).select(
        *_REPORT_COLUMNS
    )


def silver_quality_report(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the violation count for each of the sixteen checks on the cleansed tables.

    Five of them count a column's distinct values instead and have no pass/fail result.
    """
    return run_checks(silver_checks(Layers(spark, source, load_time))).select(
        *_REPORT_COLUMNS
    )


def gold_quality_report(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the violation count and table row count for each of the three star schema checks."""
    keys = [DIM_CUSTOMERS.key, DIM_PRODUCTS.key]
    star = Layers(spark, source, load_time).star(read_often=True, fact_cols=keys)
    report = run_checks(gold_checks(star))
    return report.select(
        "check_no", "table_name", "table_rows", "result_rows", "passed"
    )
