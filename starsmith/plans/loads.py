"""Full refreshes of the bronze, silver and gold layers.

Each table is overwritten atomically, so loads are idempotent and a failed load leaves the table's
previous rows intact. All runs are recorded in the warehouse's load audit. The load time defaults
to the warehouse clock.
"""

import posixpath
from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starsmith.operators.cleansing import LOAD_TIMESTAMP_COL, add_load_timestamp
from starsmith.operators.frames import union_with_label
from starsmith.operators.profiling import column_totals, control_totals, row_counts
from starsmith.plans.audit import LayerLoad, RowSource, audit_table
from starsmith.plans.gold import StarSchema
from starsmith.plans.layers import Layers
from starsmith.plans.silver import cleanse
from starsmith.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from starsmith.sources.catalog import scan_table
from starsmith.sources.extracts import ingest_csv
from starsmith.sources.schemas import (
    EXTRACT_SCHEMAS,
    EXTRACTS_BY_SYSTEM,
    PRODUCTS,
    SILVER_SCHEMAS,
)
from starsmith.sources.tables import Table


def _reader_options(csv_options: Mapping[str, str], name: str) -> dict[str, str]:
    """Merge the shared CSV options with per-table overrides, keyed as `<name>.<option>`."""
    scoped = [(*key.rpartition("."), value) for key, value in csv_options.items()]
    common = {option: value for table, _, option, value in scoped if not table}
    return common | {
        option: value for table, _, option, value in scoped if table == name
    }


def refresh_bronze(
    warehouse: Warehouse,
    csv_folder: str,
    load_time: datetime | None = None,
    csv_options: Mapping[str, str] | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite each bronze table with its extract and return the run's audit records.

    `paths` maps some or all tables to a file or folder, absolute or relative to `csv_folder`.
    The default is `<table>.csv`. A `csv_options` key such as `crm_cust_info.multiLine` applies only
    to that table, so one multiline extract does not make the others' files unsplittable.
    """
    paths, csv_options = paths or {}, csv_options or {}
    configured_tables = {
        *paths,
        *(key.rpartition(".")[0] for key in csv_options if "." in key),
    }
    if unknown := configured_tables - set(EXTRACT_SCHEMAS):
        raise ValueError(f"there are no extracts called {sorted(unknown)}")

    def read_extract(name: str) -> DataFrame:
        path = paths.get(name, f"{name}.csv")
        options = _reader_options(csv_options, name)
        path = path if ":/" in path else posixpath.join(csv_folder, path)
        return ingest_csv(warehouse.spark, path, EXTRACT_SCHEMAS[name], **options)

    return store_bronze(warehouse, read_extract, load_time)


def store_bronze(
    warehouse: Warehouse, read_extract: RowSource, load_time: datetime | None = None
) -> DataFrame:
    """Overwrite each bronze table with already typed rows and return the run's audit records."""
    warehouse.define_tables(BRONZE, EXTRACT_SCHEMAS)
    return LayerLoad.begin(warehouse, BRONZE, load_time).run(
        EXTRACTS_BY_SYSTEM, read_extract
    )


def build_silver_table(name: str, raw: DataFrame, load_time: datetime) -> DataFrame:
    """Cleanse raw rows for the silver layer and add the load timestamp."""
    return add_load_timestamp(cleanse(name, raw, load_time), load_time)


def declared_schemas(layer: str) -> Mapping[str, StructType]:
    """Return the six bronze or silver table schemas. Silver schemas end with the load timestamp."""
    ts_field = StructField(LOAD_TIMESTAMP_COL, TimestampNTZType())
    silver = {
        name: StructType([*schema, ts_field]) for name, schema in SILVER_SCHEMAS.items()
    }
    return {BRONZE: EXTRACT_SCHEMAS, SILVER: silver}[layer]


def create_silver_tables(warehouse: Warehouse) -> None:
    """Create any missing silver tables."""
    warehouse.define_tables(SILVER, declared_schemas(SILVER))


def _run_silver_load(load: LayerLoad, read_bronze: RowSource) -> DataFrame:
    create_silver_tables(load.warehouse)
    return load.run(
        EXTRACTS_BY_SYSTEM,
        lambda name: build_silver_table(name, read_bronze(name), load.load_time),
    )


def refresh_silver(
    warehouse: Warehouse, read_bronze: RowSource, load_time: datetime | None = None
) -> DataFrame:
    """Overwrite each silver table with cleansed bronze data and return the run's audit records."""
    return _run_silver_load(LayerLoad.begin(warehouse, SILVER, load_time), read_bronze)


def resume_silver_load(warehouse: Warehouse, read_bronze: RowSource) -> DataFrame:
    """Resume the last silver load with its original load time; return the run's audit records."""
    return _run_silver_load(LayerLoad.latest(warehouse, SILVER), read_bronze)


def refresh_gold(
    warehouse: Warehouse, source: str, load_time: datetime | None = None
) -> DataFrame:
    """Write the star schema from one read of the source's silver layer; return the audit records.

    Surrogate keys change between loads, so the three tables are published in one commit.
    """
    load = LayerLoad.begin(warehouse, GOLD, load_time)
    # Build the star schema lazily in the first step so its duration and errors are audited too.
    get_star = cache(
        Layers(warehouse.spark, source, load.load_time, use_stored_gold=False).star
    )
    sequential_groups = [[name] for name in StarSchema._fields]
    audit = load.run(
        sequential_groups, lambda name: getattr(get_star(), name), together=True
    )
    warehouse.define_tables(
        GOLD, {name: df.schema for name, df in get_star()._asdict().items()}
    )
    return audit


def stored_bronze(warehouse: Warehouse, layers: Layers, name: str) -> Table:
    """Return a bronze table, first appending the full extract from `layers` if it is not loaded.

    A table written only by incremental deliveries exists but has no load number.
    """
    table = warehouse.table(BRONZE, name)
    source_is_target = layers.root == warehouse.root and table.exists()
    if table.marks().get("load_no") is None and not source_is_target:
        table.append_rows(layers.bronze(name), {"load_no": 0})
    return table


def stored_silver(warehouse: Warehouse, layers: Layers, name: str) -> Table:
    """Return a silver table for incremental updates, initialising it from `layers` if missing."""
    table = warehouse.table(SILVER, name)
    if not table.exists():
        table.full_refresh(add_load_timestamp(layers.silver(name), layers.load_time))
    return table


def source_layers(warehouse: Warehouse, source: str) -> Layers:
    """Return the layers used to initialise missing tables, as of the warehouse's current time."""
    return Layers(warehouse.spark, source, warehouse.now())


def silver_status(warehouse: Warehouse, audit: DataFrame) -> DataFrame:
    """Return each silver table's run status with its current rows_stored and load_time."""
    timestamps = {
        name: warehouse.table(SILVER, name).read().select(LOAD_TIMESTAMP_COL)
        for name in EXTRACT_SCHEMAS
    }
    table_stats = (
        union_with_label("table_name", timestamps)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("rows_stored"),
            F.max(LOAD_TIMESTAMP_COL).alias("load_time"),
        )
    )
    statuses = audit.where(F.isnotnull("table_name")).select(
        "run_no", "table_name", "status"
    )
    return statuses.join(table_stats, "table_name", "left").fillna({"rows_stored": 0})


def load_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
    csv_options: dict | None = None,
    paths: dict | None = None,
) -> DataFrame:
    """Load the six CSV extracts unchanged into typed bronze tables and return the audit records.

    Each extract is a file or a folder of files in `source`, named `<table>.csv` unless overridden
    in `paths`. A row that does not match its schema fails the load. Each file is read once, with
    no shuffle.
    """
    return refresh_bronze(
        Warehouse(spark, target), source, load_time, csv_options, paths
    )


def load_bronze(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
    csv_options: dict | None = None,
    paths: dict | None = None,
) -> DataFrame:
    """Run `load_extracts`, then return control totals to reconcile with the source system.

    The totals are each stored column's row, null and distinct counts and total text length.
    """
    warehouse = Warehouse(spark, target)
    refresh_bronze(warehouse, source, load_time, csv_options, paths)
    return control_totals(
        {name: warehouse.table(BRONZE, name).read() for name in EXTRACT_SCHEMAS}
    )


def describe_tables(spark: SparkSession, target: str) -> DataFrame:
    """Return the position, type, and row and null counts of stored bronze and silver columns."""
    warehouse, profiles = Warehouse(spark, target), {}
    for layer in (BRONZE, SILVER):
        tables = {name: warehouse.table(layer, name) for name in EXTRACT_SCHEMAS}
        if stored_dfs := {
            name: table.read() for name, table in tables.items() if table.exists()
        }:
            profiles[layer] = column_totals(stored_dfs).drop("text_length")
    if not profiles:
        raise FileNotFoundError(f"there is no bronze or silver table in {target}")
    return union_with_label("layer", profiles)


def recreate_layer(
    spark: SparkSession, target: str, *, layer: str = BRONZE
) -> DataFrame:
    """Drop the bronze or silver tables and recreate them empty with their declared schemas.

    Other layers are unaffected. Returns the output of `describe_tables`.
    """
    Warehouse(spark, target).recreate_tables(layer, declared_schemas(layer))
    return describe_tables(spark, target)


def name_warehouse(spark: SparkSession, target: str, *, name: str) -> DataFrame:
    """Set a warehouse's SQL database prefix, to avoid a collision when two folders share a name.

    Registers the stored tables under the prefix and returns the databases.
    """
    warehouse = Warehouse(spark, target)
    warehouse.set_name(name)
    warehouse.attach()
    return spark.sql(f"SHOW DATABASES LIKE '{name}_*'")


def load_silver(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the six silver tables from bronze, adding the load timestamp to every row.

    Returns each table's bronze and silver row counts, load timestamp and status. Only customers
    are deduplicated, so the counts must match for all other tables.
    """
    warehouse = Warehouse(spark, target)
    layers = Layers(spark, source)
    bronze_dfs = {name: layers.bronze(name) for name in EXTRACT_SCHEMAS}
    audit = refresh_silver(warehouse, bronze_dfs.get, load_time)
    bronze_counts = row_counts(bronze_dfs).withColumnRenamed("row_count", "rows_read")
    return bronze_counts.join(silver_status(warehouse, audit), "table_name").select(
        "table_name", "rows_read", "rows_stored", "load_time", "status"
    )


def resume_silver(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Resume a failed or killed silver load, skipping the tables it completed."""
    warehouse = Warehouse(spark, target)
    return silver_status(
        warehouse, resume_silver_load(warehouse, Layers(spark, source).bronze)
    )


def reload_silver_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = PRODUCTS,
    load_time: datetime | None = None,
) -> DataFrame:
    """Rebuild a single silver table, for example after its extract has been corrected.

    Returns the table as read through the SQL catalog, including the load timestamp.
    """
    warehouse = Warehouse(spark, target)
    df = build_silver_table(
        table, Layers(spark, source).bronze(table), load_time or warehouse.now()
    )
    warehouse.define_tables(SILVER, {table: df.schema})
    warehouse.table(SILVER, table).full_refresh(df)
    return scan_table(spark, f"{warehouse.database(SILVER)}.{table}")


def load_gold(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Materialise both dimensions and the fact table so reports do not have to recompute them.

    Returns the audited status and row count of the three tables.
    """
    audit = refresh_gold(Warehouse(spark, target), source, load_time)
    return audit.where(F.isnotnull("table_name")).select(
        "table_name", "status", "row_count"
    )


def load_audit(spark: SparkSession, target: str) -> DataFrame:
    """Return the load history: status, row count, duration and any error per run and table."""
    return audit_table(Warehouse(spark, target)).read()
