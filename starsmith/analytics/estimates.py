"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.functions.dates import month_start
from starsmith.operators.frames import union_all
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import GOLD, Warehouse
from starsmith.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES

HLL_BITS = 14  # 8 kB per sketch, standard error 0.8%
THETA_BITS = 16  # about 1 MB per sketch, standard error 0.4%
QUANTILE_ACCURACY = 2_000  # rank error is at most 1/2,000 of the row count
TRACKED_KEYS = 10_000  # count error is below 0.03% of the row count

PERCENTILES = [25, 50, 75, 90, 99]
HOT_KEY_SHARE = 0.0015


def _hash_for_sketch(col: str) -> Column:
    """Hash values so that sketches do not skip empty strings. Nulls are still skipped."""
    return F.when(F.isnotnull(col), F.xxhash64(col))


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate dated order lines by month into line_count and customer and order HLL sketches."""
    return sales.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("sls_cust_id", HLL_BITS).alias("customers"),
        F.hll_sketch_agg(_hash_for_sketch("sls_ord_num"), HLL_BITS).alias("orders"),
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_monthly_sketches` into estimates per month, year and 'all'."""
    date_str = F.col("order_month").cast("string")
    periods = F.array(
        F.substring(date_str, 1, 7), F.substring(date_str, 1, 4), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders"),
        )
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall.

    Small monthly sketches are stored and merged for longer periods, so a customer active in
    several months is counted once and the order lines are scanned only once.
    """
    table = Warehouse(spark, target).table(GOLD, "report_monthly_sketches")
    table.full_refresh(
        build_monthly_sketches(Layers(spark, source).sales_with("sls_order_dt"))
    )
    return roll_up_sketches(table.read())


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 25th to 99th percentiles of order value per year.

    An order is assigned to the year of its earliest line; undated orders have a null year.
    """
    orders = (
        Layers(spark, source)
        .sales_with("sls_ord_num")
        .groupBy("sls_ord_num")
        .agg(
            F.year(F.min("sls_order_dt")).alias("order_year"),
            total("sls_sales").alias("value"),
        )
    )
    quantiles = [percent / 100 for percent in PERCENTILES]
    yearly = orders.groupBy("order_year").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("values"),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(PERCENTILES), "values"))
    return yearly.select("*", by_percentile.alias("percentile", "order_value")).select(
        "order_year", "percentile", "order_count", "order_value"
    )


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find hot customer and product keys in the raw order lines, in a single scan.

    Hot keys are usually catch-all accounts or placeholders. Every key with at least 0.2% of the
    lines is returned, and none with less than 0.1%.
    """
    key_cols = ["sls_cust_id", "sls_prd_key"]
    max_hot_keys = int(2 / HOT_KEY_SHARE)

    def approx_top_keys(col: str) -> Column:
        top_k = F.expr(f"approx_top_k({col}, {max_hot_keys}, {TRACKED_KEYS})")
        return top_k.cast(
            "array<struct<key_value: string, estimated_lines: bigint>>"
        ).alias(col)

    sales = Layers(spark, source).bronze(SALES)
    return (
        sales.agg(F.count("*").alias("total_lines"), *map(approx_top_keys, key_cols))
        .unpivot("total_lines", key_cols, "column_name", "top")
        .select("column_name", F.inline("top"), "total_lines")
        .where(F.isnotnull("key_value"))
        .where(F.col("estimated_lines") >= HOT_KEY_SHARE * F.col("total_lines"))
    )


def approx_key_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the pairwise overlap of customer numbers across the three customer sources.

    Low overlap flags a key format change before an expensive join returns no rows.
    """
    layers = Layers(spark, source)
    keys_by_source = {
        "crm": layers.bronze(CUSTOMERS).select(_hash_for_sketch("cst_key")),
        "demographics": layers.silver(DEMOGRAPHICS).select(_hash_for_sketch("cid")),
        "locations": layers.silver(LOCATIONS).select(_hash_for_sketch("cid")),
    }
    sketches = union_all(keys.toDF(name) for name, keys in keys_by_source.items()).agg(
        *(F.theta_sketch_agg(name, THETA_BITS).alias(name) for name in keys_by_source)
    )

    def estimate_overlap(a: str, b: str) -> Column:
        key_counts = [F.theta_sketch_estimate(a), F.theta_sketch_estimate(b)]
        shared_count = F.least(
            F.theta_sketch_estimate(F.theta_intersection(a, b)), *key_counts
        )
        return F.struct(F.lit(a), F.lit(b), *key_counts, shared_count)

    pairs = F.array(
        *(estimate_overlap(a, b) for a, b in combinations(keys_by_source, 2))
    )
    return sketches.select(F.inline(pairs)).toDF(
        "source_a", "source_b", "keys_a", "keys_b", "shared_keys"
    )
