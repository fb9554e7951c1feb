"""Product analytics: sales performance, rankings and margins."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.analytics.common import (
    build_fact_aggregates,
    filter_known_products,
    publish_report,
)
from starsmith.functions.columns import safe_divide, total
from starsmith.operators.frames import union_all
from starsmith.operators.ordering import OrderedRows
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.schemas import PRODUCTS
from starsmith.sources.staging import stage_summary


def _product_number() -> Column:
    return F.col("sls_prd_key").alias("product_number")


def report_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish each current product's orders, customers, units, revenue and average unit price.

    Products with no sales are included with zero totals.
    """
    star = Layers(spark, source, load_time).star()
    sales = star.fact_sales.groupBy("product_key").agg(
        *build_fact_aggregates(
            {"order_count": "order_number", "customer_count": "customer_key"}
        ),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    report = (
        star.dim_products.select(
            "product_key", "product_number", "category", "subcategory"
        )
        .join(stage_summary(sales), "product_key", "left")
        .fillna(0, ["order_count", "customer_count", "quantity", "revenue"])
        .withColumn("avg_unit_price", safe_divide("revenue", "quantity"))
    )
    return publish_report(Warehouse(spark, target), "report_products", report)


def top_products_per_category(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Return the `top` products by revenue in each country and category.

    Ties are broken by lowest product number. Spark applies the per-group limit within each task
    before shuffling for the ranking, so a dominant country does not cause skew.
    """
    facts = Layers(spark, source).facts("country", "category", "product_number")
    market_window = Window.partitionBy("country", "category")
    rank_window = market_window.orderBy(F.desc("revenue"), "product_number")
    return (
        facts.where(F.isnotnull("product_number"))
        .groupBy("country", "category", "product_number")
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
        .select("country", "category", "position", "product_number", "revenue")
    )


def product_abc_classes(
    spark: SparkSession, source: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank known products by revenue and classify them as A, B or C by cumulative share.

    Class A covers the products needed to reach `a_percent` of total revenue, and class B those
    needed to reach `b_percent`. Products without positive revenue are excluded.
    """
    layers = Layers(spark, source)
    revenues = (
        layers.sales_with("sls_prd_key")
        .groupBy(_product_number())
        .agg(total("sls_sales").alias("revenue"))
    )
    positive_revenues = filter_known_products(
        revenues.where(F.col("revenue") > 0), layers
    )
    ranked = OrderedRows.of(
        positive_revenues, [], [F.desc("revenue"), "product_number"]
    )
    grand_total = ranked.rows().agg(total("revenue")).first()[0]

    def prior_share_below(percent: int) -> Column:
        return F.col("so_far") - F.col("revenue") < math.ceil(
            Fraction(grand_total * percent, 100)
        )

    abc_class = (
        F.when(prior_share_below(a_percent), "A")
        .when(prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return (
        ranked.with_running_totals(position=F.lit(1), so_far=F.col("revenue"))
        .rows()
        .withColumn("cumulative_share", safe_divide("so_far", F.lit(grand_total)))
        .withColumn("abc_class", abc_class)
        .drop("so_far")
    )


def product_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare each known product's yearly revenue with the prior calendar year and its own mean."""
    layers = Layers(spark, source)
    yearly = (
        layers.sales_with("sls_prd_key", "sls_order_dt")
        .groupBy(_product_number(), F.year("sls_order_dt").alias("order_year"))
        .agg(total("sls_sales").alias("revenue"))
    )
    product_window = Window.partitionBy("product_number")
    previous_year_window = product_window.orderBy("order_year").rangeBetween(-1, -1)
    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    trend = (
        F.when(revenue > previous_revenue, "up")
        .when(revenue < previous_revenue, "down")
        .when(revenue == previous_revenue, "flat")
    )
    return (
        filter_known_products(yearly, layers)
        .withColumn("previous_revenue", F.sum(revenue).over(previous_year_window))
        .withColumn("trend", trend)
        .withColumn("mean_revenue", F.avg(revenue).over(product_window))
    )


def _get_cost_changes(versions: DataFrame) -> DataFrame:
    """Return the unit cost per product and effective date, taking the highest if several apply."""
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    return (
        versions.where(start <= F.coalesce(end, start))
        .groupBy(F.col("prd_key").alias("product_number"), start.alias("day"))
        .agg(F.max("prd_cost").alias("new_cost"))
    )


def margin_at_order_date(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue, cost and margin per product and year, using the cost as of the order date.

    Order lines not covered by any product version are counted in uncosted_lines and excluded from
    cost and margin.

    Product versions in silver are contiguous, so the version in effect on a date is the one that
    started most recently. This replaces a range join with a forward fill of the cost over each
    product's daily rows, which are bounded by the number of calendar days.
    """
    layers = Layers(spark, source)
    order_lines = layers.sales_with("sls_prd_key", "sls_order_dt").select(
        _product_number(),
        F.col("sls_order_dt").alias("day"),
        "sls_sales",
        "sls_quantity",
    )
    daily = (
        union_all([order_lines, _get_cost_changes(layers.silver(PRODUCTS))])
        .groupBy("product_number", "day")
        .agg(
            F.count_if(F.isnull("new_cost")).alias("lines"),
            total("sls_sales").alias("amount"),
            total("sls_quantity").alias("units"),
            F.max("new_cost").alias("new_cost"),
        )
    )
    product_window = Window.partitionBy("product_number").orderBy("day")
    cost = F.col("units") * F.col("unit_cost")
    return (
        daily.withColumn(
            "unit_cost", F.last("new_cost", ignorenulls=True).over(product_window)
        )
        .where(F.col("lines") > 0)
        .groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            total(F.when(F.isnull("unit_cost"), F.col("lines"))).alias(
                "uncosted_lines"
            ),
            F.sum("amount").alias("revenue"),
            total(cost).alias("cost"),
            total(F.col("amount") - cost).alias("margin"),
        )
    )
