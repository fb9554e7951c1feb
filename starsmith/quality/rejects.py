"""Audit and quarantine rows that are unfit for reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import concat_true_condition_names
from starsmith.functions.money import violates_amount_rule
from starsmith.operators.checks import is_after_any
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.frames import union_all
from starsmith.operators.joins import balanced_join, flag_missing_keys
from starsmith.operators.versions import all_but_latest
from starsmith.plans.layers import Layers
from starsmith.plans.silver import CUSTOMER_TIE_BREAK, latest_customer_records
from starsmith.plans.warehouse import REJECTS, SILVER, Warehouse
from starsmith.quality.values import DATES_AFTER_ORDER
from starsmith.session import run_concurrently
from starsmith.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    SALES,
    SALES_COLUMNS,
    SALES_MEASURES,
)
from starsmith.sources.staging import stage


def discarded_customer_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the raw customer records excluded from silver, with a rejection reason.

    'null_id' records have no customer id, and a 'copy' is an exact duplicate of the retained
    record. A 'tie' has the same date but different values, so the tie-break was arbitrary and
    should be reviewed. All others are 'superseded' by a newer record.
    """
    raw_df = Layers(spark, source).bronze(CUSTOMERS)
    record = F.struct(*CUSTOMER_COLUMNS)
    latest_record = F.col("kept")
    latest_df = latest_customer_records(raw_df).select("cst_id", record.alias("kept"))
    duplicates_df = all_but_latest(
        drop_null_keys(raw_df, ["cst_id"]),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_TIE_BREAK,
    )
    reason = (
        F.when(F.isnull("cst_id"), "null_id")
        .when(record == latest_record, "copy")
        .when(
            latest_record["cst_create_date"].eqNullSafe(F.col("cst_create_date")), "tie"
        )
        .otherwise("superseded")
    )
    rejected_df = union_all(
        [
            balanced_join(duplicates_df, latest_df, ["cst_id"], left_keys=raw_df),
            raw_df.where(F.isnull("cst_id")),
        ]
    )
    table = Warehouse(spark, target).table(REJECTS, CUSTOMERS)
    table.full_refresh(rejected_df.select(*CUSTOMER_COLUMNS, reason.alias("reason")))
    return table.read()


def with_rule_violations(sales: DataFrame, layers: Layers) -> DataFrame:
    """Add `reasons`, listing the rules each cleansed line violates (an empty string if none)."""
    foreign_keys = {
        "no_product": layers.known_product(),
        "no_customer": layers.known_customer(),
    }
    rules = {
        "amount": violates_amount_rule(*SALES_MEASURES),
        "customer": F.col("no_customer"),
        "date_order": is_after_any("sls_order_dt", DATES_AFTER_ORDER),
        "no_date": F.isnull("sls_order_dt"),
        "product": F.col("no_product"),
    }
    flagged_df = flag_missing_keys(sales, foreign_keys)
    return flagged_df.select(
        *SALES_COLUMNS, concat_true_condition_names(rules).alias("reasons")
    )


def quarantine_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split cleansed lines into trusted and quarantine tables, and return the quarantined lines.

    Each quarantined line lists every rule it violates. The tables are published only if their
    combined row count matches the input.
    """
    warehouse = Warehouse(spark, target)
    layers = Layers(spark, source)
    trusted_table = warehouse.table(SILVER, "crm_sales_trusted")
    quarantine_table = warehouse.table(REJECTS, SALES)

    sales = layers.silver(SALES)
    flagged_df = stage(with_rule_violations(sales, layers))
    is_valid = F.col("reasons") == ""
    valid_batch, invalid_batch, expected_count = run_concurrently(
        spark,
        partial(trusted_table.write, flagged_df.where(is_valid).drop("reasons")),
        partial(quarantine_table.write, flagged_df.where(~is_valid)),
        sales.count,
    )
    if valid_batch.row_count + invalid_batch.row_count != expected_count:
        raise RuntimeError(
            f"{valid_batch.row_count} trusted and {invalid_batch.row_count} quarantined lines do not make {expected_count}"
        )
    trusted_table.publish(valid_batch)
    quarantine_table.publish(invalid_batch)
    return quarantine_table.read()
