"""Jobs that merge the CRM change feeds into silver and track the resulting changes.

Merges are atomic, and replaying a feed changes no values. If the table to merge into is missing
from the target warehouse, it is first loaded from the source extracts.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import any_null, total
from starsmith.functions.dates import month_start
from starsmith.operators.changes import (
    LAST_CHANGE_ID_COL,
    apply_changes,
    get_latest_changes,
    diff_snapshots,
    is_delete,
    build_version_history,
    update_key_registry,
)
from starsmith.operators.cleansing import drop_null_keys, add_load_timestamp
from starsmith.operators.frames import union_all
from starsmith.operators.joins import balanced_join, sparse_filter_join
from starsmith.operators.ordering import assign_surrogate_key
from starsmith.plans.deliveries import DEFAULT_DELIVERY_TIME
from starsmith.plans.layers import Layers
from starsmith.plans.loads import source_layers, stored_silver
from starsmith.plans.silver import silver_sales, standardize_customers
from starsmith.plans.warehouse import CONTROL, GOLD, REJECTS, SILVER, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.extracts import read_source
from starsmith.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FEED,
    CUSTOMERS,
    ORDER_LINE_KEY,
    SALES,
    SALES_COLUMNS,
    SALES_FEED,
)
from starsmith.sources.staging import small_tasks_for, stage
from starsmith.sources.tables import Split, Table

CUSTOMER_KEY = ["cst_id"]


def _order_month() -> Column:
    return month_start("sls_order_dt").alias("order_month")


def _quarantine_null_keys(rejects: Table, feed: DataFrame, keys: Sequence[str]) -> None:
    null_key_rows = feed.where(any_null(keys)).distinct()
    if rejects.exists():
        null_key_rows = null_key_rows.join(rejects.read(), "change_id", "left_anti")
    rejects.append_rows(null_key_rows)


def _log_latest_changes(log: Table, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    if log.exists():
        feed = union_all([feed, balanced_join(log.read(), feed, keys, "left_semi")])
    return log.read(log.append_rows(get_latest_changes(feed, keys)).folders)


def receive_feed(
    warehouse: Warehouse, source: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key in a feed, quarantining rows with a null key column.

    The latest changes, including deletes, are logged and compared with later feeds, so a
    late-arriving change can neither overwrite a newer one nor restore a deleted record.
    """
    feed = read_source(warehouse.spark, source, name)
    changes, _ = run_concurrently(
        warehouse.spark,
        partial(_log_latest_changes, warehouse.table(CONTROL, name), feed, keys),
        partial(_quarantine_null_keys, warehouse.table(REJECTS, name), feed, keys),
    )
    return changes


def upsert_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the silver customers table.

    The latest change for each id replaces the whole row. Returns the stored table, in which
    last_change_id identifies that change.
    """
    warehouse = Warehouse(spark, target)
    table, changes = run_concurrently(
        spark,
        partial(stored_silver, warehouse, source_layers(warehouse, source), CUSTOMERS),
        partial(receive_feed, warehouse, source, CUSTOMER_FEED, CUSTOMER_KEY),
    )
    load_time = load_time or warehouse.now(DEFAULT_DELIVERY_TIME)
    changes = add_load_timestamp(standardize_customers(changes), load_time)
    table.full_refresh(apply_changes(table.read(), changes, CUSTOMER_KEY))
    return table.read().select(*CUSTOMER_COLUMNS, LAST_CHANGE_ID_COL)


def monthly_product_summary(sales: DataFrame) -> DataFrame:
    """Aggregate line count, distinct customers and revenue by order month and product."""
    return sales.groupBy(_order_month(), "sls_prd_key").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
        total("sls_sales").alias("revenue"),
    )


def _summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table(GOLD, "report_product_months")


def _overwrite_summary_months(
    summary: Table, stale_folders: Sequence[str], sales: DataFrame, refreshed: bool
) -> None:
    summary_df = monthly_product_summary(sales).withColumn(
        "refreshed", F.lit(refreshed)
    )
    with small_tasks_for(summary_df):
        summary.rewrite(
            stale_folders, summary_df, split_by=Split("month", F.col("order_month"))
        )


def _find_affected_folders(sales: Table, changes: DataFrame) -> list[str]:
    """Return the sales partition folders that contain changed order lines.

    Changes do not carry the original order date, so this scans the two key columns.
    """
    return sales.folders_holding(
        lambda df: sparse_filter_join(df, changes, ORDER_LINE_KEY, "left_semi")
    )


def refresh_summary(
    warehouse: Warehouse, changes: DataFrame, stale_folders: Sequence[str]
) -> None:
    """Recompute the months where `changes` add or remove a line, reading only their partitions.

    `stale_folders` are the sales folders that contain changed lines. All logged changes are
    applied, so the summary is correct whether or not earlier feeds have been merged into sales.
    """
    sales = warehouse.table(SILVER, SALES)
    summary = _summary_table(warehouse)
    logged_changes = silver_sales(warehouse.table(CONTROL, SALES_FEED).read())
    versions = union_all(
        [sales.read(stale_folders), logged_changes.where(~is_delete())]
    )
    affected_lines = sparse_filter_join(versions, changes, ORDER_LINE_KEY, "left_semi")
    month = _order_month().cast("string")
    months = {row[0] for row in affected_lines.select(month).distinct().collect()}

    latest_changes = stage(get_latest_changes(logged_changes, ORDER_LINE_KEY))
    merged = apply_changes(
        sales.read(sales.folders_for(months)), latest_changes, ORDER_LINE_KEY
    )
    is_affected = F.when(month.isNull(), None in months).otherwise(
        month.isin(months - {None})
    )
    _overwrite_summary_months(
        summary, summary.folders_for(months), merged.where(is_affected), refreshed=True
    )


def merge_sales_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge new, corrected and cancelled order lines into the silver sales table.

    The latest change for an order and product replaces all lines with that key. The table is
    partitioned by order month, and only folders with updated or deleted lines are rewritten, so
    unchanged history is untouched. The `refresh_changed_months` summary is kept in sync if it
    exists. Returns the stored table, in which last_change_id identifies each row's latest change.
    """
    warehouse = Warehouse(spark, target)
    table, changes = run_concurrently(
        spark,
        partial(stored_silver, warehouse, source_layers(warehouse, source), SALES),
        partial(receive_feed, warehouse, source, SALES_FEED, ORDER_LINE_KEY),
    )
    load_time = load_time or warehouse.now(DEFAULT_DELIVERY_TIME)
    changes = add_load_timestamp(silver_sales(changes), load_time)
    stale_folders = _find_affected_folders(table, changes)

    # Refresh the summary first: once a line is deleted, its order month can no longer be found.
    if _summary_table(warehouse).exists():
        refresh_summary(warehouse, changes, stale_folders)

    table.rewrite(
        stale_folders, apply_changes(table.read(stale_folders), changes, ORDER_LINE_KEY)
    )
    return table.read().select(*SALES_COLUMNS, LAST_CHANGE_ID_COL)


def refresh_changed_months(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the monthly product summary from a change feed, rewriting only affected months.

    Distinct customer counts are not additive, so each affected month is recomputed in full. The
    summary is created on first use. Returns the summary, in which `refreshed` flags the months
    recomputed since its creation.
    """
    warehouse = Warehouse(spark, target)
    sales = stored_silver(warehouse, source_layers(warehouse, source), SALES)
    if not (summary := _summary_table(warehouse)).exists():
        _overwrite_summary_months(summary, [], sales.read(), refreshed=False)
    changes = receive_feed(warehouse, source, SALES_FEED, ORDER_LINE_KEY)
    refresh_summary(warehouse, changes, _find_affected_folders(sales, changes))
    return summary.read()


def _read_customers_and_feed(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    feed = read_source(spark, source, CUSTOMER_FEED)
    return Layers(spark, source).silver(CUSTOMERS), standardize_customers(feed)


def _build_customer_snapshots(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    before, feed = _read_customers_and_feed(spark, source)
    after = apply_changes(before, get_latest_changes(feed, CUSTOMER_KEY), CUSTOMER_KEY)
    return before, after.drop(LAST_CHANGE_ID_COL)


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return every version of each customer with its validity period (SCD Type 2).

    The silver customers table holds only current state; this one supports point-in-time queries.
    The initial snapshot and all changes are retained, and the history of each id in a feed is
    rebuilt from them, so feeds may arrive out of order.
    """
    warehouse, (snapshot, feed) = Warehouse(spark, target), _read_customers_and_feed(
        spark, source
    )
    table = warehouse.table(SILVER, "crm_cust_history")
    baseline, log = (
        warehouse.table(CONTROL, f"crm_cust_{name}") for name in ["start", "changes"]
    )
    if not baseline.exists():
        baseline.full_refresh(snapshot)
    log.create(feed.schema)
    changes = drop_null_keys(feed, CUSTOMER_KEY).distinct()
    log.append_rows(changes.join(log.read(), "change_id", "left_anti"))

    history_inputs, unchanged = [baseline.read(), log.read()], []
    if table.exists():
        history_inputs = [
            balanced_join(df, feed, CUSTOMER_KEY, "left_semi") for df in history_inputs
        ]
        unchanged = [balanced_join(table.read(), feed, CUSTOMER_KEY, "left_anti")]
    table.full_refresh(
        union_all([build_version_history(*history_inputs, CUSTOMER_KEY), *unchanged])
    )
    return table.read()


def diff_customer_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers that the feed inserts, deletes or updates, with the changed columns.

    Only the before and after snapshots are compared, so changes that cancel out are not reported.
    """
    return diff_snapshots(*_build_customer_snapshots(spark, source), CUSTOMER_KEY)


def register_customers(registry: Table, customers: DataFrame, load_no: int) -> None:
    """Update the surrogate key registry with the customers from one load."""
    existing_keys = registry.read() if registry.exists() else None
    ids = customers.select(*CUSTOMER_KEY)
    registry.full_refresh(
        update_key_registry(existing_keys, ids, "customer_key", load_no)
    )


def stable_customer_keys(
    spark: SparkSession, source: str, target: str | None = None, *, load_no: int = 2
) -> DataFrame:
    """Assign customer surrogate keys that are stable across reloads, using a key registry.

    A new registry is seeded from the extract as load 1. The snapshot after applying the feed is
    registered as load `load_no`. Returns the registry with renumbered_key, the key each active
    customer would get if numbered from scratch, to show the key drift stored facts would have had.
    """
    registry = Warehouse(spark, target).table(CONTROL, "customer_key_register")
    before, after = _build_customer_snapshots(spark, source)
    if not registry.exists():
        register_customers(registry, before, load_no=1)
    renumbered = assign_surrogate_key(
        after.select(*CUSTOMER_KEY), "renumbered_key", CUSTOMER_KEY
    )
    register_customers(registry, renumbered, load_no)
    return registry.read().join(renumbered, CUSTOMER_KEY, "left")
