"""Build one golden record per person by merging the records of all their customer ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.analytics.common import publish_report
from starsmith.analytics.customers import customer_identity_clusters
from starsmith.functions.columns import total
from starsmith.functions.text import UNKNOWN
from starsmith.operators.joins import balanced_join
from starsmith.plans.gold import DIM_CUSTOMERS
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import DEFAULT_LOAD_TIME, Warehouse
from starsmith.sources.staging import prepare_join_lookup

MERGED_FIELDS = [
    col for col in DIM_CUSTOMERS.attributes if col not in ("customer_id", "create_date")
]


def _select_surviving_value(field: str) -> Column:
    is_populated = ~F.col(field).cast("string").isin("", UNKNOWN)
    return F.max(F.when(is_populated, F.struct("create_date", "customer_id", field)))[
        field
    ]


def golden_customer_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish and return one golden record per identity cluster, with order count and revenue.

    Survivorship is applied per field, ignoring null, empty and unknown values. The value comes
    from the latest record, with ties broken by highest id and then highest value. The
    id-to-cluster mapping is published as gold.customer_clusters.
    """
    warehouse = Warehouse(spark, target)
    layers = Layers(spark, source, load_time)
    clusters = customer_identity_clusters(spark, source, load_time=load_time)
    clusters = publish_report(warehouse, "customer_clusters", clusters)

    candidates = layers.dimension(DIM_CUSTOMERS, DIM_CUSTOMERS.attributes)
    members = clusters.withColumnRenamed("cst_id", "customer_id")
    records = (
        balanced_join(candidates, members, ["customer_id"])
        .groupBy("cluster_id", "cluster_size")
        .agg(*(_select_surviving_value(field).alias(field) for field in MERGED_FIELDS))
    )
    # Most ids equal their cluster_id, so the lookup only needs the few that differ.
    duplicate_ids = clusters.where("cst_id != cluster_id")
    cluster_lookup = prepare_join_lookup(
        duplicate_ids.selectExpr("cst_id AS sls_cust_id", "cluster_id")
    )
    purchases = (
        balanced_join(
            layers.sales_with("sls_cust_id"), cluster_lookup, ["sls_cust_id"], "left"
        )
        .groupBy(F.coalesce("cluster_id", "sls_cust_id").alias("cluster_id"))
        .agg(
            F.count_distinct("sls_ord_num").alias("order_count"),
            total("sls_sales").alias("revenue"),
        )
    )
    golden = records.join(purchases, "cluster_id", "left").fillna(
        {"order_count": 0, "revenue": 0}
    )
    return publish_report(warehouse, "golden_customers", golden)
