"""Sales trends and fulfilment.

All windows run over rows pre-aggregated by day or month, so their partition size is bounded by the
date range rather than by the number of order lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.analytics.common import build_fact_aggregates, publish_report
from starsmith.functions.columns import safe_divide, total
from starsmith.functions.dates import month_index, month_start
from starsmith.operators.cubes import cube_with_distinct_counts
from starsmith.operators.percentiles import percentile_of, with_cumulative_counts
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.schemas import SALES
from starsmith.sources.staging import stage_summary


def report_sales_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly orders, customers, units and revenue, with running total and growth.

    Comparisons use calendar months, so they are null when the comparison month had no sales.
    """
    facts = Layers(spark, source).facts("customer_key").where(F.isnotnull("order_date"))
    monthly = facts.groupBy(month_start("order_date").alias("order_month")).agg(
        *build_fact_aggregates(
            {"order_count": "order_number", "customer_count": "customer_key"}
        )
    )
    month_window = Window.orderBy(month_index("order_month"))

    def lag_revenue(months_back: int) -> Column:
        return F.sum("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    previous_year = F.col("previous_year_revenue")
    report = (
        stage_summary(monthly)
        .withColumns(
            {
                "running_revenue": F.sum("revenue").over(month_window),
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
            }
        )
        .withColumn(
            "yearly_growth",
            safe_divide(F.col("revenue") - previous_year, previous_year),
        )
    )
    return publish_report(Warehouse(spark, target), "report_sales_monthly", report)


def daily_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue per product and sale date, with rolling 7-day, 28-day and YTD totals."""
    daily = (
        Layers(spark, source)
        .sales_with("sls_prd_key", "sls_order_dt")
        .groupBy("sls_prd_key", "sls_order_dt")
        .agg(total("sls_sales"))
        .toDF("product_number", "order_date", "revenue")
    )
    rolling_window = Window.partitionBy("product_number").orderBy(
        F.unix_date("order_date")
    )
    ytd_window = Window.partitionBy("product_number", F.year("order_date")).orderBy(
        "order_date"
    )
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window.rangeBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(rolling_window.rangeBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of order lines, orders, customers and revenue by country, category and year.

    Distinct order and customer counts are non-additive, so dashboards need them computed at every
    level. grouping_level is a bitmask that distinguishes subtotals from null values: 4 when
    country is rolled up, 2 for category and 1 for year.
    """
    facts = Layers(spark, source).facts("customer_key", "country", "category")
    dimensions = ("country", "category", "order_year")
    cube = cube_with_distinct_counts(
        facts.withColumn("order_year", F.year("order_date")),
        dimensions,
        distinct={"order_count": "order_number", "customer_count": "customer_key"},
        sums={"line_count": F.lit(1), "revenue": F.col("sales_amount")},
    )
    return cube.select(
        "grouping_level",
        *dimensions,
        "line_count",
        "order_count",
        "customer_count",
        "revenue"
    )


def shipping_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of days to ship per country and month.

    Order lines missing either date, or shipped before the order date, are excluded.
    after_due_lines counts the lines shipped after the payment due date.
    """
    facts = Layers(spark, source).facts("country")
    group_cols = ["country", "order_month"]
    histogram = (
        facts.withColumn("days", F.datediff("ship_date", "order_date"))
        .withColumn("order_month", month_start("order_date"))
        .where(F.col("days") >= 0)
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("ship_date") > F.col("due_date")).alias("late"),
        )
    )
    return (
        with_cumulative_counts(histogram, group_cols, "days", "lines")
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("mean_days"),
            percentile_of("days", 50).alias("median_days"),
            percentile_of("days", 95).alias("p95_days"),
            F.max("days").alias("max_days"),
            F.sum("late").alias("after_due_lines"),
        )
    )


def unshipped_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute end-of-day open order lines and revenue for each date with an order or shipment.

    A line enters the backlog on its order date and leaves on its ship date, if any. A running sum
    over these events avoids joining each line to every date on which it is open.
    """
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    intervals = (
        Layers(spark, source)
        .silver(SALES)
        .where(order_date <= F.coalesce(ship_date, order_date))
        .groupBy(order_date, ship_date)
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("amount"))
    )
    events = intervals.unpivot(
        ["lines", "amount"], [order_date, ship_date], "event", "backlog_date"
    )
    is_order = F.col("event") == "sls_order_dt"
    lines = F.col("lines")
    amount = F.col("amount")
    daily = (
        events.dropna()
        .groupBy("backlog_date")
        .agg(
            total(F.when(is_order, lines)).alias("ordered_lines"),
            total(F.when(~is_order, lines)).alias("shipped_lines"),
            F.sum(F.when(is_order, amount).otherwise(-amount)).alias("net_amount"),
        )
    )
    date_window = Window.orderBy("backlog_date")
    return daily.withColumns(
        {
            "open_lines": F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(
                date_window
            ),
            "open_amount": F.sum("net_amount").over(date_window),
        }
    ).drop("net_amount")
