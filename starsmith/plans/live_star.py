"""Incrementally refresh a fact table with stable customer keys from the change feeds."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsmith.functions.dates import month_start
from starsmith.operators.changes import LAST_CHANGE_ID_COL
from starsmith.operators.cleansing import project_rename
from starsmith.operators.joins import ForeignKey, balanced_join, resolve_dimension_keys
from starsmith.operators.lookups import can_join_without_shuffle
from starsmith.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_BUSINESS_NAMES
from starsmith.plans.loads import source_layers, stored_silver
from starsmith.plans.merges import (
    merge_sales_changes,
    register_customers,
    upsert_customers,
)
from starsmith.plans.warehouse import CONTROL, GOLD, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.schemas import CUSTOMERS, SALES
from starsmith.sources.staging import small_tasks_for
from starsmith.sources.tables import Split, Table


def _find_stale_months(
    facts: Table, sales: Table, key_registry: Table
) -> set[str | None]:
    """Return the months whose order lines or active customers changed since the last fact write.

    The fact table's commit metadata records its inputs, so this is correct after a crash at any
    point.
    """
    metadata = facts.marks()
    changed_folders = set(sales.folders()) ^ set(metadata.get("sales", []))
    if metadata:
        previous_ids, current_ids = (
            key_registry.read(folders)
            .where("is_active")
            .selectExpr("cst_id AS sls_cust_id")
            for folders in (metadata["register"], None)
        )
        changed_ids = (
            previous_ids.union(current_ids)
            .groupBy("sls_cust_id")
            .count()
            .where("count = 1")
        )
        filter_affected_sales = partial(
            balanced_join, right=changed_ids, keys=["sls_cust_id"], how="left_semi"
        )
        changed_folders.update(sales.folders_holding(filter_affected_sales))
    return set(map(Split.value_of, changed_folders))


def refresh_star_from_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    master_data: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Apply one batch of both change feeds to silver, the customer key registry and the fact table.

    Batches may arrive out of order or be redelivered. A fact row has its customer's surrogate key
    while that customer is active: the key is backfilled when the customer arrives and set to null
    on deletion. Only affected month partitions are rebuilt. The first run bootstraps its tables
    from `master_data`, which defaults to `source`. Returns gold.fed_fact_sales, whose product keys
    reference gold.fed_dim_products.
    """
    warehouse = Warehouse(spark, target)
    layers = source_layers(warehouse, master_data or source)
    key_registry = warehouse.table(CONTROL, "customer_key_register")
    products = warehouse.table(GOLD, "fed_dim_products")
    facts = warehouse.table(GOLD, "fed_fact_sales")
    customers, sales = run_concurrently(
        spark,
        *(
            partial(stored_silver, warehouse, layers, name)
            for name in (CUSTOMERS, SALES)
        ),
    )
    if not key_registry.exists():
        register_customers(key_registry, customers.read(), load_no=1)
    if not products.exists():
        products.full_refresh(layers.dimension(DIM_PRODUCTS))

    merge_actions = (
        partial(merge, spark, source, warehouse.root, load_time=load_time)
        for merge in (upsert_customers, merge_sales_changes)
    )
    run_concurrently(spark, *merge_actions)
    load_no = facts.marks().get("load_no", 1) + 1
    register_customers(key_registry, customers.read(), load_no)

    stale_months = _find_stale_months(facts, sales, key_registry)
    foreign_keys = {
        DIM_PRODUCTS.key: ForeignKey(
            "sls_prd_key", products.read(), DIM_PRODUCTS.natural_key
        ),
        DIM_CUSTOMERS.key: ForeignKey(
            "sls_cust_id", key_registry.read().where("is_active"), "cst_id"
        ),
    }
    sales_df = sales.read(sales.folders_for(stale_months))
    resolved_df = resolve_dimension_keys(sales_df, foreign_keys)
    fact_df = project_rename(
        resolved_df, FACT_BUSINESS_NAMES | {LAST_CHANGE_ID_COL: LAST_CHANGE_ID_COL}
    )
    # Sales are already partitioned by month, so repartition only if a join shuffles them.
    lookups = (fk.table.select(fk.table_key, key) for key, fk in foreign_keys.items())
    needs_repartition = not all(
        can_join_without_shuffle(sales_df, lookup) for lookup in lookups
    )
    with small_tasks_for(fact_df):
        facts.rewrite(
            facts.folders_for(stale_months),
            fact_df,
            {
                "load_no": load_no,
                "sales": sales.folders(),
                "register": key_registry.folders(),
            },
            Split("month", month_start("order_date"), gather=needs_repartition),
        )
    return facts.read()
