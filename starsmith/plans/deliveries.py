"""Incrementally load CSV files that arrive between full extracts, delivered as a table of lines.

Rows keep their source file name and line number, and lines already in a table are skipped. All
jobs here except `append_silver_sales` are therefore safe to rerun, and a file may be delivered in
parts or redelivered with corrections.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.cleansing import LOAD_TIMESTAMP_COL
from starsmith.operators.frames import union_all, union_with_label
from starsmith.operators.joins import balanced_join
from starsmith.operators.profiling import group_counts
from starsmith.operators.versions import latest_per_key
from starsmith.plans.loads import (
    source_layers,
    build_silver_table,
    stored_bronze,
    stored_silver,
)
from starsmith.plans.silver import split_product_key
from starsmith.plans.warehouse import BRONZE, CONTROL, REJECTS, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.extracts import read_source
from starsmith.sources.lines import HEADER_LINE, ParsedLines
from starsmith.sources.schemas import (
    EXTRACT_LINES,
    EXTRACT_SCHEMAS,
    PRODUCTS,
    SALES,
    SALES_COLUMNS,
)
from starsmith.sources.staging import stage
from starsmith.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_DELIVERY_TIME = datetime(2026, 4, 1)
FILE_KEY = ["source_table", "file_name"]


def line_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table, which stores rejected lines with their rejection reason."""
    return warehouse.table(REJECTS, EXTRACT_LINES)


def _append_new_lines(table: Table, rows: DataFrame) -> None:
    """Append the rows whose file and line number are not already in the table.

    Deduplicating against the target table, rather than separate tracking state, stays correct
    after a crash at any point.
    """
    if table.exists() and "file_name" in (existing_df := table.read()).columns:
        file_key = [col for col in FILE_KEY if col in rows.columns]
        loaded_keys = balanced_join(
            existing_df.select(*file_key, "line_no"), rows, file_key, "left_semi"
        )
        rows = balanced_join(rows, loaded_keys, [*file_key, "line_no"], "left_anti")
    table.append_rows(rows)


def _build_bronze_append_actions(
    warehouse: Warehouse, parsed: ParsedLines, table_names: Iterable[str]
) -> list[Callable[[], None]]:
    return [
        partial(_append_new_lines, warehouse.table(BRONZE, name), parsed.accepted(name))
        for name in table_names
    ]


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, only: str | None = None
) -> None:
    """Append valid lines to their source's bronze table and quarantine invalid ones.

    If `only` names a source table, lines from all other sources are left for another job.
    """
    schemas = EXTRACT_SCHEMAS
    if only is not None:
        lines = lines.where(F.col("source_table") == only)
        schemas = {only: schemas[only]}
    parsed = ParsedLines(lines, schemas)
    run_concurrently(
        warehouse.spark,
        partial(_append_new_lines, line_quarantine_table(warehouse), parsed.rejected()),
        *_build_bronze_append_actions(warehouse, parsed, schemas),
    )


def _validate_files(lines: DataFrame) -> DataFrame:
    rejected_lines = ParsedLines(lines, EXTRACT_SCHEMAS).rejected()
    rejected_keys = rejected_lines.selectExpr(*FILE_KEY, "line_no AS bad_line")
    return (
        union_all([lines.select(*FILE_KEY, "line_no"), rejected_keys])
        .groupBy(*FILE_KEY)
        .agg(
            F.count_if(F.col("line_no") != HEADER_LINE).alias("data_lines"),
            F.count("bad_line").alias("rejected_lines"),
            F.min("bad_line").alias("first_bad_line"),
            F.when(F.count("bad_line") > 0, "refused")
            .otherwise("loaded")
            .alias("status"),
        )
    )


def ingest_whole_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load only the files in which every line is valid, and return the file ledger.

    Files recorded as loaded in the ledger are skipped before parsing. Rejected files are
    revalidated, so a corrected file can be redelivered under the same name.
    """
    ledger = warehouse.table(CONTROL, "file_ledger")
    is_loaded = F.col("status") == "loaded"
    if ledger.exists():
        lines = balanced_join(
            lines, ledger.read().where(is_loaded), FILE_KEY, "left_anti"
        )

    file_statuses = stage(_validate_files(lines))
    # Always write on the first attempt, because that also creates the tables.
    if not ledger.exists() or not file_statuses.where(is_loaded).isEmpty():
        valid_lines = balanced_join(
            lines, file_statuses.where(is_loaded), FILE_KEY, "left_semi"
        )
        parsed = ParsedLines(valid_lines, EXTRACT_SCHEMAS)
        run_concurrently(
            warehouse.spark,
            *_build_bronze_append_actions(warehouse, parsed, EXTRACT_SCHEMAS),
        )
    attempt_no = ledger.marks().get("offer_no", 0) + 1
    ledger.append_rows(
        file_statuses.withColumn("offer_no", F.lit(attempt_no)),
        {"offer_no": attempt_no},
    )
    return latest_per_key(ledger.read(), FILE_KEY, "offer_no").drop("offer_no")


def delivered_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the bronze rows that came from incremental deliveries rather than a full extract."""
    bronze_df = warehouse.table(BRONZE, table_name).read()
    if "file_name" not in bronze_df.columns:
        bronze_df = bronze_df.selectExpr(
            "*", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
        )
    delivered_df = bronze_df.where(F.isnotnull("file_name"))
    return delivered_df.select(
        "file_name", "line_no", *EXTRACT_SCHEMAS[table_name].fieldNames()
    )


def ingest_sales_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse delivered sales lines into the bronze sales table, quarantining malformed ones.

    Returns all raw delivered rows now in that table, each with its file name and line number.
    """
    warehouse = Warehouse(spark, target)
    ingest_lines(warehouse, read_source(spark, source, EXTRACT_LINES), only=SALES)
    return delivered_rows(warehouse, SALES)


def quarantine_extract_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the delivered lines of all six sources, and return the quarantined lines.

    Each includes its rejection reason and, for an invalid value, the column name, so that it can
    be sent back to the source for correction.
    """
    warehouse = Warehouse(spark, target)
    ingest_lines(warehouse, read_source(spark, source, EXTRACT_LINES))
    return line_quarantine_table(warehouse).read()


def load_extract_files_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each delivered file all-or-nothing, for sources where partial data is misleading.

    A second ingestion pass at the end adds only the files that landed during the load. Returns the
    ledger with each file's line count, rejected line count, status and bronze row count.
    """
    warehouse = Warehouse(spark, target)
    ingest_whole_files(warehouse, read_source(spark, source, EXTRACT_LINES))
    ledger = ingest_whole_files(warehouse, read_source(spark, source, EXTRACT_LINES))
    file_names_by_table = {
        name: delivered_rows(warehouse, name).select("file_name")
        for name in EXTRACT_SCHEMAS
    }
    row_counts = group_counts(
        union_with_label("source_table", file_names_by_table),
        FILE_KEY,
        name="rows_stored",
    )
    return ledger.join(row_counts, FILE_KEY, "left").fillna({"rows_stored": 0})


def append_silver_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Cleanse delivered sales lines and append them to silver without modifying existing rows.

    Not idempotent: rows are not merged or deduplicated, so a rerun appends them again. The load
    timestamp distinguishes deliveries. Malformed lines are quarantined. Returns the full table.
    """
    warehouse = Warehouse(spark, target)
    table = stored_silver(warehouse, source_layers(warehouse, source), SALES)
    lines = read_source(spark, source, EXTRACT_LINES).where(
        F.col("source_table") == SALES
    )
    parsed = ParsedLines(lines, {SALES: EXTRACT_SCHEMAS[SALES]})
    _append_new_lines(line_quarantine_table(warehouse), parsed.rejected())
    raw_df = parsed.accepted(SALES).select(*SALES_COLUMNS)
    load_time = load_time or warehouse.now(DEFAULT_DELIVERY_TIME)
    batch = table.append_rows(build_silver_table(SALES, raw_df, load_time))
    silver_df = table.read()
    log.info(
        "%s: %d rows added, %d in all", table.path, batch.row_count, silver_df.count()
    )
    return silver_df.select(*SALES_COLUMNS, LOAD_TIMESTAMP_COL)


def merge_product_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge new and backdated product versions into silver, closing and splitting validity ranges.

    Version ordering depends on raw values that silver does not retain. Delivered versions are
    therefore appended to bronze, and the affected products are reprocessed from there; all other
    rows keep their values and load timestamp. If the merge would drop an existing version, nothing
    is published. Returns the stored version history.
    """
    warehouse = Warehouse(spark, target)
    layers = source_layers(warehouse, source)
    load_time = load_time or warehouse.now(DEFAULT_DELIVERY_TIME)
    bronze, silver = run_concurrently(
        spark,
        partial(stored_bronze, warehouse, layers, PRODUCTS),
        partial(stored_silver, warehouse, layers, PRODUCTS),
    )
    ingest_lines(warehouse, read_source(spark, source, EXTRACT_LINES), only=PRODUCTS)

    # Struct equality is null-safe per field, so versions with a null key also match.
    join_key = F.struct("cat_id", "prd_key").alias("product")
    version = F.struct(*EXTRACT_SCHEMAS[PRODUCTS].fieldNames())
    raw_df = split_product_key(bronze.read().withColumn("version", version)).select(
        "*", join_key
    )
    affected_keys = stage(
        raw_df.where(F.isnotnull("file_name")).select("product").distinct()
    )

    affected_df = balanced_join(raw_df, affected_keys, ["product"], "left_semi").select(
        "version.*"
    )
    unchanged_df = balanced_join(
        silver.read().select("*", join_key), affected_keys, ["product"], "left_anti"
    )
    merged_df = unchanged_df.drop("product").unionByName(
        build_silver_table(PRODUCTS, affected_df, load_time)
    )
    batch = silver.write(merged_df)
    derived_cols = ["prd_end_dt", LOAD_TIMESTAMP_COL]
    missing_df = (
        silver.read()
        .drop(*derived_cols)
        .exceptAll(silver.read(batch.folders).drop(*derived_cols))
    )
    if missing_count := missing_df.count():
        raise ValueError(
            f"bronze lacks {missing_count} of silver's product versions; reload both first"
        )
    silver.publish(batch)
    return silver.read().drop(LOAD_TIMESTAMP_COL)
