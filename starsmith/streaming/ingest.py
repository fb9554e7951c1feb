"""Streaming ingestion of delivered CSV lines into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.operators.frames import union_all, union_with_label
from starsmith.plans.deliveries import delivered_rows, line_quarantine_table
from starsmith.plans.warehouse import BRONZE, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.extracts import DEFAULT_BATCH_BYTES, read_landing_stream
from starsmith.sources.lines import ParsedLines
from starsmith.sources.schemas import EXTRACT_LINES, EXTRACT_SCHEMAS
from starsmith.sources.tables import Table
from starsmith.streaming.runtime import Stream


def _route_lines(
    warehouse: Warehouse, lines: DataFrame
) -> list[tuple[Table, DataFrame]]:
    parsed = ParsedLines(lines, EXTRACT_SCHEMAS)
    accepted = [
        (warehouse.table(BRONZE, name), parsed.accepted(name))
        for name in EXTRACT_SCHEMAS
    ]
    return [*accepted, (line_quarantine_table(warehouse), parsed.rejected())]


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Count stored rows, quarantined rows, ingested files and null fields per source table."""

    def count_nulls_per_row(name: str) -> DataFrame:
        null_count = sum(
            F.isnull(col).cast("int") for col in EXTRACT_SCHEMAS[name].fieldNames()
        )
        return delivered_rows(warehouse, name).select(
            "file_name", null_count.alias("nulls")
        )

    stored = union_with_label(
        "source_table", {name: count_nulls_per_row(name) for name in EXTRACT_SCHEMAS}
    )
    quarantined = (
        line_quarantine_table(warehouse).read().select("source_table", "reason")
    )
    return (
        union_all([stored, quarantined])
        .groupBy("source_table")
        .agg(
            F.count("file_name").alias("rows_stored"),
            F.count("reason").alias("rows_quarantined"),
            F.count_distinct("file_name").alias("files_stored"),
            total("nulls").alias("null_fields"),
        )
    )


def stream_bronze_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Route each incoming CSV line exactly once to its typed bronze table or the quarantine table.

    Each table records its last committed batch ID, so a batch written to only some of the seven
    tables is completed on restart. Returns the cumulative ingestion summary per source table.
    """
    warehouse = Warehouse(spark, target)
    stream = Stream(warehouse, "bronze_ingest")
    lines = read_landing_stream(spark, source, EXTRACT_LINES, batch_bytes)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        routes = _route_lines(warehouse, batch_df)
        run_concurrently(
            spark, *(partial(stream.append_once, *route, batch_id) for route in routes)
        )

    stream.for_each_batch(lines, write_batch)
    if not line_quarantine_table(warehouse).exists():  # No data has arrived yet
        for table, df in _route_lines(warehouse, lines):
            table.create(df.schema)
    return ingest_summary(warehouse)
