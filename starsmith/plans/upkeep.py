"""Table maintenance: small-file compaction and customer erasure requests.

Both jobs vacuum obsolete files written by the current run. The library never deletes files from
earlier runs; their folders are logged and listed by `unused_storage` for a retention job.
"""

import logging
import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.functions.text import fold, remove_separator
from starsmith.operators.changes import get_latest_changes, is_delete
from starsmith.operators.cleansing import add_load_timestamp
from starsmith.operators.frames import create_small_df, union_all
from starsmith.operators.joins import ForeignKey, balanced_join, flag_missing_keys
from starsmith.plans.gold import FACT_SALES, StarSchema
from starsmith.plans.layers import Layers
from starsmith.plans.loads import (
    refresh_gold,
    refresh_silver,
    stored_bronze,
    stored_silver,
)
from starsmith.plans.silver import demographics_customer_number, silver_sales
from starsmith.plans.warehouse import (
    BRONZE,
    CONTROL,
    GOLD,
    MAX_ROWS_PER_FILE,
    SILVER,
    Warehouse,
)
from starsmith.session import run_concurrently
from starsmith.sources.extracts import read_source
from starsmith.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    SALES,
)
from starsmith.sources.staging import stage
from starsmith.sources.tables import Split, Table

log = logging.getLogger(__name__)

SMALL_FILE_LINES = 250_000
TARGET_FILE_LINES = 500_000

_CUSTOMER_COLUMN = {SALES: "sls_cust_id", FACT_SALES: "customer_key"}


def _core_tables(warehouse: Warehouse) -> dict[tuple[str, str], Table]:
    names = {BRONZE: EXTRACT_SCHEMAS, SILVER: EXTRACT_SCHEMAS, GOLD: StarSchema._fields}
    return {
        (layer, name): warehouse.table(layer, name)
        for layer in names
        for name in names[layer]
    }


def _vacuum_table(table: Table) -> None:
    for path in table.free_unused():
        log.warning(
            "an earlier run wrote %s, which is no longer used; please remove it", path
        )


def unused_storage(spark: SparkSession, target: str) -> DataFrame:
    """List the obsolete bronze, silver and star schema folders that can be deleted."""
    folders = [
        {"layer": layer, "table_name": name, "folder": folder}
        for (layer, name), table in _core_tables(Warehouse(spark, target)).items()
        for folder in table.unused_folders()
    ]
    return create_small_df(
        spark, folders, "layer string, table_name string, folder string"
    )


def _log_table_size(table: Table, phase: str) -> None:
    sizes = [size for folder in table.folders() for size in table.file_sizes(folder)]
    log.info(
        "%s %s compaction: %d files, %d bytes",
        table.path,
        phase,
        len(sizes),
        sum(sizes),
    )


def compact(table: Table) -> None:
    """Rewrite the partitions that have too many files or oversized files.

    Folders of full-sized files are skipped, so a few late-arriving rows do not trigger a rewrite
    of a large partition. New files are committed only if their row count matches the old files'.
    An interrupted compaction leaves the table unchanged and is safe to retry.
    """
    partition_col = table.layout.value.cast("string")
    file_path = F.col("_metadata.file_path")
    write_id = F.substring_index(F.substring_index("file", "/data/", -1), "/", 1)
    file_stats = (
        table.read()
        .groupBy(partition_col.alias("value"), file_path.alias("file"))
        .count()
    )
    folder_stats = file_stats.groupBy("value", write_id.alias("write")).agg(
        F.sum("count").alias("lines"),
        F.count("*").alias("files"),
        F.max("count").alias("largest"),
    )
    folders_by_partition = defaultdict(list)
    for folder in folder_stats.collect():
        folders_by_partition[folder.value].append(folder)

    has_unpartitioned = any("=" not in folder for folder in table.folders())
    row_counts, skipped_folders = Counter(), set()
    for partition, folders in folders_by_partition.items():
        max_files = math.ceil(sum(stats.lines for stats in folders) / SMALL_FILE_LINES)
        must_rewrite = [
            stats
            for stats in folders
            if has_unpartitioned or stats.largest > MAX_ROWS_PER_FILE
        ]
        if not must_rewrite and sum(stats.files for stats in folders) <= max_files:
            continue
        for stats in folders:
            if stats in must_rewrite or stats.lines < stats.files * SMALL_FILE_LINES:
                row_counts[partition] += stats.lines
            else:
                skipped_folders.add((stats.write, partition))
    if not row_counts:
        return

    candidates = table.folders_for(row_counts)
    stale_folders = [
        path
        for path in candidates
        if (path.partition("/")[0], Split.value_of(path)) not in skipped_folders
    ]
    plan = [
        {"_value": value, "_files": math.ceil(n / TARGET_FILE_LINES)}
        for value, n in row_counts.items()
    ]
    plan_df = F.broadcast(
        create_small_df(table.spark, plan, "_value string, _files int")
    )
    # Salt by file and row index: spreads exact duplicates evenly and is stable across task retries.
    salted = table.read(stale_folders).withColumn(
        "_lot", F.xxhash64(file_path, "_metadata.row_index")
    )
    num_tasks = sum(entry["_files"] for entry in plan)
    repartitioned = salted.join(
        plan_df, partition_col.eqNullSafe(F.col("_value"))
    ).repartition(num_tasks, "_value", F.pmod("_lot", "_files"))
    layout = replace(table.layout, gather=False, max_file_rows=MAX_ROWS_PER_FILE)
    batch = table.write(repartitioned.drop("_lot", "_value", "_files"), layout)
    if batch.row_count != row_counts.total():
        raise RuntimeError(
            f"compaction wrote {batch.row_count} rows instead of {row_counts.total()}"
        )
    retained_folders = sorted(set(table.folders()) - set(stale_folders))
    table.publish(replace(batch, folders=retained_folders + batch.folders))


def compact_silver_sales(spark: SparkSession, target: str) -> DataFrame:
    """Compact the small files that appends and merges leave in silver sales, then vacuum it.

    Partitions that are already compact are skipped. Returns the line count, order count, revenue
    and file count per order month after compaction.
    """
    table = Warehouse(spark, target).table(SILVER, SALES)
    _log_table_size(table, "before")
    compact(table)
    _vacuum_table(table)
    _log_table_size(table, "after")
    by_month = table.read().groupBy(table.layout.value.alias("order_month"))
    return by_month.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        total("sls_sales").alias("revenue"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )


def _normalize_customer_number(key: Column | str) -> Column:
    return F.nullif(fold(key), F.lit(""))


def _customer_numbers_to_erase(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the normalised customer numbers used only by the ids being erased."""
    valid_df = customers.where(F.isnotnull("cst_id"))
    flagged = flag_missing_keys(valid_df, {"stays": ForeignKey("cst_id", ids, "id")})
    customer_numbers = flagged.groupBy(
        _normalize_customer_number("cst_key").alias("id")
    ).agg(F.bool_or("stays").alias("stays"))
    return stage(
        customer_numbers.where(F.isnotnull("id") & ~F.col("stays")).select("id")
    )


def _erase_from_bronze(bronze: dict[str, Table], ids: DataFrame) -> None:
    customer_numbers = _customer_numbers_to_erase(bronze[CUSTOMERS].read(), ids)

    def anti_join(df: DataFrame, key: Column, erased_keys: DataFrame) -> DataFrame:
        return balanced_join(
            df.withColumn("id", key), erased_keys, ["id"], "left_anti"
        ).drop("id")

    sales = flag_missing_keys(
        bronze[SALES].read(), {"stays": ForeignKey("sls_cust_id", ids, "id")}
    )
    masked_customer_id = F.when(F.col("stays"), F.col("sls_cust_id"))
    join_keys = {
        DEMOGRAPHICS: demographics_customer_number(),
        LOCATIONS: remove_separator("cid", "-"),
    }
    retained_dfs = {
        name: anti_join(
            bronze[name].read(),
            _normalize_customer_number(join_keys[name]),
            customer_numbers,
        )
        for name in join_keys
    }
    retained_dfs[SALES] = sales.withColumn("sls_cust_id", masked_customer_id).drop(
        "stays"
    )
    writes = (
        partial(bronze[name].full_refresh, df) for name, df in retained_dfs.items()
    )
    run_concurrently(ids.sparkSession, *writes)
    # Overwrite customers last: a retry needs their records to look up the customer numbers.
    retained_customers = anti_join(bronze[CUSTOMERS].read(), F.col("cst_id"), ids)
    bronze[CUSTOMERS].full_refresh(
        anti_join(
            retained_customers, _normalize_customer_number("cst_key"), customer_numbers
        )
    )


def _table_counts(warehouse: Warehouse, name: str) -> DataFrame:
    def count_rows(layer: str, table_name: str, table: Table) -> DataFrame:
        customer_col = _CUSTOMER_COLUMN.get(table_name)
        anonymous_count = (
            F.count_if(F.isnull(customer_col))
            if customer_col
            else F.lit(None).cast("bigint")
        )
        return table.read().select(
            F.lit(layer).alias("layer"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias(name),
            anonymous_count.alias("anonymous_rows"),
        )

    return stage(
        union_all(
            count_rows(*key, table) for key, table in _core_tables(warehouse).items()
        )
    )


def erase_deleted_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Erase customers deleted in the change feed from bronze, silver and the star schema.

    Their records are deleted, along with any under a customer number that only they use; their
    sales are kept but anonymised. Silver and gold are rebuilt from bronze, so the job fails before
    erasing if silver sales contain changes missing from bronze. Change logs, history and reports
    are not covered. Returns each table's before and after row counts and appends them to
    control.erasures.
    """
    warehouse = Warehouse(spark, target)
    load_time = load_time or warehouse.now()
    input_layers = Layers(spark, source, load_time)
    stored_layers = Layers(spark, warehouse.root, load_time)
    for ensure_table, layers in [
        (stored_bronze, input_layers),
        (stored_silver, stored_layers),
    ]:
        run_concurrently(
            spark,
            *(
                partial(ensure_table, warehouse, layers, name)
                for name in EXTRACT_SCHEMAS
            ),
        )
    if warehouse.star() is None:
        refresh_gold(warehouse, warehouse.root, load_time)

    def validate_sales_totals(sales: DataFrame, error_message: str) -> None:
        if sales.agg(F.count("*"), total("sls_sales")).first() != expected_totals:
            raise RuntimeError(error_message)

    expected_totals = (
        stored_layers.silver(SALES).agg(F.count("*"), total("sls_sales")).first()
    )
    validate_sales_totals(
        silver_sales(stored_layers.bronze(SALES)), "silver's sales differ from bronze's"
    )
    counts_before = _table_counts(warehouse, "rows_before").drop("anonymous_rows")
    changes = get_latest_changes(read_source(spark, source, CUSTOMER_FEED), ["cst_id"])
    ids = stage(changes.where(is_delete()).select(F.col("cst_id").alias("id")))

    _erase_from_bronze(
        {name: warehouse.table(BRONZE, name) for name in EXTRACT_SCHEMAS}, ids
    )
    refresh_silver(warehouse, stored_layers.bronze, load_time)
    validate_sales_totals(
        stored_layers.silver(SALES), "the erasure changed the sales' lines or revenue"
    )
    refresh_gold(warehouse, warehouse.root, load_time)

    report = counts_before.join(
        _table_counts(warehouse, "rows_after"), ["layer", "table_name"]
    )
    warehouse.table(CONTROL, "erasures").append_rows(
        add_load_timestamp(report, load_time)
    )
    for table in _core_tables(warehouse).values():
        _vacuum_table(table)
    return report
