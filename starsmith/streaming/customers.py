"""Streaming jobs for customer records and registrations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.changes import INSERT
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.versions import max_struct
from starsmith.plans.silver import (
    CUSTOMER_TIE_BREAK,
    silver_sales,
    standardize_customers,
)
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.extracts import DEFAULT_BATCH_BYTES, read_landing_stream
from starsmith.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FEED,
    CUSTOMERS,
    SALES_FEED,
)
from starsmith.streaming.runtime import Stream

FIRST_WEEK_DURATION = timedelta(days=7)
SALES_SALT_BUCKETS = 16


def stream_latest_customers(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Upsert the latest cleansed record for each customer, regardless of arrival order.

    The state holds the raw record because ties are broken on raw values. Returns the stored
    customers, which match the silver table, with a count of the records received for each.
    """
    records = drop_null_keys(
        read_landing_stream(spark, source, CUSTOMERS, batch_bytes), ["cst_id"]
    )
    latest = records.groupBy("cst_id").agg(
        max_struct(["cst_create_date", *CUSTOMER_TIE_BREAK]).alias("record"),
        F.count("*").alias("record_count"),
    )
    customers = standardize_customers(latest.select("*", "record.*"))
    stream = Stream(Warehouse(spark, target), "latest_customers")
    return stream.upsert(
        customers.select(*CUSTOMER_COLUMNS, "record_count"), ["cst_id"]
    )


def _distinct_inserts(feed: DataFrame, customer_id_col: str, *cols: str) -> DataFrame:
    inserts = drop_null_keys(
        feed.where(F.col("change_type") == INSERT), [customer_id_col]
    )
    projected = inserts.select(
        "change_id", "changed_at", F.col(customer_id_col).alias("cst_id"), *cols
    )
    return projected.dropDuplicates(["change_id"])


def _week_bucket(col: str) -> Column:
    return F.floor(F.unix_date(F.col(col).cast("date")) / FIRST_WEEK_DURATION.days)


def first_week_orders(customer_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Join each registration to the customer's order lines booked in the following 168 hours.

    The join key is the customer ID, a week bucket and a salt. Each order line has one bucket and
    one salt, while the far fewer registrations are replicated across both buckets they span and
    all salts. Salting spreads the state of a skewed key such as a catch-all account, and bucketing
    restricts comparisons to order lines close in time to the registration.
    """
    week = _week_bucket("changed_at")
    registrations = (
        _distinct_inserts(customer_feed, "cst_id")
        .withColumn("week", F.explode(F.array(week, week + 1)))
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(SALES_SALT_BUCKETS - 1)))
        )
        .withColumnsRenamed(
            {"change_id": "customer_change_id", "changed_at": "registered_at"}
        )
    )
    bookings = (
        _distinct_inserts(
            silver_sales(sales_feed), "sls_cust_id", "sls_ord_num", "sls_sales"
        )
        .withColumns(
            {"week": week, "salt": F.pmod(F.hash("change_id"), SALES_SALT_BUCKETS)}
        )
        .withColumnsRenamed({"change_id": "sales_change_id", "changed_at": "booked_at"})
    )
    registered_at = F.col("registered_at")
    return (
        registrations.join(bookings, ["cst_id", "week", "salt"])
        .where(
            F.col("booked_at").between(
                registered_at, registered_at + F.lit(FIRST_WEEK_DURATION)
            )
        )
        .select(
            "customer_change_id",
            "sales_change_id",
            "cst_id",
            "registered_at",
            "booked_at",
            "sls_ord_num",
            "sls_sales",
        )
    )


def stream_new_customer_orders(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Match new customers to their first-week order lines with a stream-stream join.

    Either side may arrive first or arbitrarily late, and each match is written exactly once.
    Returns all matches.
    """
    new_customer_orders = first_week_orders(
        read_landing_stream(spark, source, CUSTOMER_FEED, batch_bytes),
        read_landing_stream(spark, source, SALES_FEED, batch_bytes),
    )
    return Stream(Warehouse(spark, target), "new_customer_orders").append(
        new_customer_orders
    )
