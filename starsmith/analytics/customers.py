"""Customer analytics: spend, purchase frequency, retention, demographics and entity resolution."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.analytics.common import (
    aggregate_customer_periods,
    build_fact_aggregates,
    filter_known_customers,
    publish_report,
)
from starsmith.functions.columns import safe_divide, total
from starsmith.functions.dates import age_in_years, month_index, month_start
from starsmith.functions.text import fold
from starsmith.operators.components import connected_components, link_to_min_node
from starsmith.operators.joins import balanced_join
from starsmith.operators.percentiles import with_quantile_scores
from starsmith.operators.profiling import group_counts
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.schemas import CUSTOMERS, DEMOGRAPHICS
from starsmith.sources.staging import prepare_join_lookup, stage, stage_summary


def report_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish each customer's age, orders, products, spend and recency as of the load date.

    Customers with no purchases are included with zero totals.
    """
    star = Layers(spark, source, load_time).star()
    as_of_date = F.lit(load_time.date())
    purchases = star.fact_sales.groupBy("customer_key").agg(
        *build_fact_aggregates(
            {"order_count": "order_number", "product_count": "product_key"}
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    report = (
        star.dim_customers.withColumn("age", age_in_years("birthdate", as_of_date))
        .select("customer_key", "customer_id", "country", "age")
        .join(stage_summary(purchases), "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "quantity", "revenue"])
        .withColumn("recency_days", F.datediff(as_of_date, "last_order_date"))
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )
    return publish_report(Warehouse(spark, target), "report_customers", report)


def compute_rfm_metrics(layers: Layers, as_of_date: date) -> DataFrame:
    """Compute recency_days, order_count and revenue per known customer before `as_of_date`."""
    order_lines = layers.sales_with("sls_cust_id").where(
        F.col("sls_order_dt") < as_of_date
    )
    metrics = order_lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(F.lit(as_of_date), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        total("sls_sales").alias("revenue"),
    )
    return filter_known_customers(metrics, layers)


def customer_rfm_scores(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Score each purchasing customer from 1 (worst) to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the fraction of customers who rank strictly lower, so ties get
    the same score.
    """
    customers = stage_summary(
        compute_rfm_metrics(Layers(spark, source), load_time.date())
    )
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("revenue"),
    }
    return with_quantile_scores(customers, score_inputs, levels=5)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each first-purchase cohort."""
    monthly = aggregate_customer_periods(
        Layers(spark, source), month_start("sls_order_dt").alias("month")
    )
    months_since = month_index("month") - month_index("cohort_month")
    activity = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        stage_summary(activity)
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "active_customers", "cohort_size", "revenue"
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def customer_activity_spells(
    spark: SparkSession, source: str, *, max_gap_days: int = 90
) -> DataFrame:
    """Sessionize each customer's purchases into spells, splitting on gaps over `max_gap_days`.

    Shows which customers lapse and how long they take to reactivate.
    """
    daily = aggregate_customer_periods(
        Layers(spark, source), F.col("sls_order_dt").alias("day")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(customer_window))
    return stage_summary(
        daily.withColumn("gap_days", F.when(gap_days > max_gap_days, gap_days))
        .withColumn(
            "spell_no", (F.count("gap_days").over(customer_window) + 1).cast("int")
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("purchase_days"),
            F.sum("revenue").alias("revenue"),
            F.max("gap_days").alias("gap_days"),
        )
    )


def sales_by_demographics(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Aggregate customers, order lines and revenue by demographic group and product line.

    Groups are defined by age decade at purchase, gender and marital status. line_share is the
    product line's share of the group's order lines.
    """
    facts = Layers(spark, source, load_time).facts(
        "customer_id", "birthdate", "gender", "marital_status", "product_line"
    )
    age = age_in_years("birthdate", "order_date")
    group_cols = ["age_decade", "gender", "marital_status"]
    group_line_count = F.sum("line_count").over(Window.partitionBy(*group_cols))
    return (
        facts.where(F.isnotnull("customer_id"))
        .withColumn("age_decade", F.when(age >= 0, age - age % 10))
        .groupBy(*group_cols, "product_line")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count("*").alias("line_count"),
            total("sales_amount").alias("revenue"),
        )
        .withColumn("line_share", F.col("line_count") / group_line_count)
    )


def _normalize_identities(layers: Layers) -> DataFrame:
    """Normalize each customer's number, first_name and last_name, converting blanks to null."""
    source_cols = {
        "number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
    }
    normalized = (
        F.nullif(fold(col), F.lit("")).alias(name) for name, col in source_cols.items()
    )
    return layers.silver(CUSTOMERS).select("cst_id", "cst_key", *normalized)


def customer_identity_clusters(
    spark: SparkSession, source: str, *, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Cluster the customer ids that belong to the same person, to avoid double counting.

    Ids match on customer number, or on full name and birth date, ignoring case and leading or
    trailing spaces. Matches are transitive. cluster_id is the smallest id in the cluster.
    """
    layers = Layers(spark, source, load_time)
    customers = stage(_normalize_identities(layers))
    birthdates = (
        layers.silver(DEMOGRAPHICS)
        .selectExpr("cid AS cst_key", "bdate")
        .dropna()
        .distinct()
    )
    with_birthdates = balanced_join(
        customers, prepare_join_lookup(birthdates), ["cst_key"]
    )

    def build_edges(df: DataFrame, *keys: str) -> DataFrame:
        return link_to_min_node(df.select("cst_id", *keys).dropna(), keys, "cst_id")

    number_edges = build_edges(customers, "number")
    person_edges = build_edges(with_birthdates, "first_name", "last_name", "bdate")
    components = connected_components(number_edges.union(person_edges)).toDF(
        "cst_id", "cluster_id"
    )
    duplicate_counts = prepare_join_lookup(
        group_counts(components, ["cluster_id"], name="others")
    )
    clustered = (
        customers.select("cst_id")
        .join(components, "cst_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "cst_id"))
    )
    return balanced_join(
        clustered, duplicate_counts, ["cluster_id"], "left", left_keys=components
    ).select("cst_id", "cluster_id", (F.zeroifnull("others") + 1).alias("cluster_size"))
