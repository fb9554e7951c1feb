"""Streaming jobs for order lines and the sales change feed."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.functions.dates import hour_start, int_to_date
from starsmith.functions.money import violates_amount_rule
from starsmith.operators.changes import is_delete
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.frames import create_small_df, union_all
from starsmith.plans.gold import DIMENSIONS, Dimension, fact_sales
from starsmith.plans.layers import Layers
from starsmith.plans.silver import silver_sales
from starsmith.plans.warehouse import Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.extracts import DEFAULT_BATCH_BYTES, read_landing_stream
from starsmith.sources.schemas import (
    ORDER_LINE_KEY,
    PRODUCTS,
    SALES,
    SALES_FEED,
    SALES_MEASURES,
)
from starsmith.streaming.runtime import Stream, compact_small_batches


def stream_fact_sales(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    master_data: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Cleanse incoming order lines, look up their surrogate keys and append them exactly once.

    The dimensions come from `master_data`, a warehouse or a folder of extracts that defaults to
    the target. They are snapshotted alongside the facts on the first run, because a reload
    reassigns surrogate keys. The keys of a large dimension are packed once and reused across
    batches and restarts. Small batches are compacted periodically. Returns the stored facts.
    """
    stream = Stream(Warehouse(spark, target), "fact_sales")
    layers = Layers(spark, master_data or target)

    def snapshot_dimension(dimension: Dimension) -> DataFrame:
        return stream.snapshot(dimension.name, lambda: layers.dimension(dimension))

    products, customers = run_concurrently(
        spark, *(partial(snapshot_dimension, dim) for dim in DIMENSIONS)
    )
    fact_table = stream.table("output")

    def build_facts(lines: DataFrame) -> DataFrame:
        return fact_sales(
            silver_sales(lines), products, customers, keep=stream.snapshot
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream.append_once(fact_table, build_facts(batch_df), batch_id)
        compact_small_batches(fact_table, batch_id)

    lines = read_landing_stream(spark, source, SALES, batch_bytes)
    if not fact_table.exists():
        empty_df = create_small_df(spark, [], lines.schema.toDDL())
        fact_table.create(build_facts(empty_df).schema)
    stream.for_each_batch(lines, write_batch)
    return fact_table.read()


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update and return the line count, quantity and revenue per order date and product.

    Late-arriving lines always count toward their order date.
    """
    lines = silver_sales(read_landing_stream(spark, source, SALES, batch_bytes))
    totals = lines.groupBy(
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_prd_key").alias("product_number"),
    ).agg(
        F.count("*").alias("line_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("revenue"),
    )
    stream = Stream(Warehouse(spark, target), "daily_sales")
    return stream.upsert(totals, ["order_date", "product_number"])


def stream_dedupe_changes(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate and cleanse the at-least-once sales feed into a change log.

    Duplicates are detected no matter how late they arrive. Returns the change log.
    """
    changes = read_landing_stream(
        spark, source, SALES_FEED, batch_bytes
    ).dropDuplicates(["change_id"])
    return Stream(Warehouse(spark, target), "sales_change_log").append(
        silver_sales(changes)
    )


def _drop_superseded_changes(changes: DataFrame) -> DataFrame:
    """Keep each order line's latest change per Arrow batch, so hot keys shuffle only a few rows."""
    keys = list(ORDER_LINE_KEY)

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("changed_at", "ascending"), ("change_id", "ascending")]
            )
            row_indices = pa.array(range(len(sorted_batch)), pa.int64())
            grouped = (
                pa.table(sorted_batch)
                .append_column("at", row_indices)
                .group_by(keys, use_threads=False)
            )
            yield sorted_batch.take(
                grouped.aggregate([("at", "max")])["at_max"].combine_chunks()
            )

    return changes.mapInArrow(keep_latest, changes.schema.toNullable())


def _compute_line_deltas(feed: DataFrame) -> DataFrame:
    """Compute deltas (new minus old) for order lines whose latest change is in the current batch.

    In a streaming query, `current_timestamp()` is the micro-batch timestamp, which distinguishes
    the current batch's changes from earlier ones.
    """
    is_active = ~is_delete()
    measures = {
        "live_lines": is_active,
        "cancelled_lines": is_delete(),
        "quantity": F.when(is_active, F.col("sls_quantity")),
        "revenue": F.when(is_active, F.col("sls_sales")),
    }
    changes = drop_null_keys(feed, ORDER_LINE_KEY).select(
        *ORDER_LINE_KEY,
        "changed_at",
        "change_id",
        *(
            F.zeroifnull(measure.cast("bigint")).alias(name)
            for name, measure in measures.items()
        ),
    )
    change = F.struct("changed_at", "change_id", *measures)
    batch_timestamp = F.current_timestamp()
    line_history = (
        _drop_superseded_changes(changes)
        .select(*ORDER_LINE_KEY, change.alias("change"), batch_timestamp.alias("batch"))
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.collect_list(F.struct("change", "batch")).alias("seen"))
    )
    prior_entries = F.filter("seen", lambda entry: entry["batch"] != batch_timestamp)
    latest_changes = {
        "new": F.array_max("seen.change"),
        "old": F.array_max(prior_entries["change"]),
    }
    new, old = F.col("new"), F.col("old")
    updated_lines = line_history.withColumns(latest_changes).where(~new.eqNullSafe(old))
    return updated_lines.select(
        "sls_ord_num",
        new["changed_at"].alias("last_changed_at"),
        *((new[name] - F.zeroifnull(old[name])).alias(name) for name in measures),
    )


def stream_order_totals(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update and return per-order totals from line changes that may arrive out of order.

    State holds each line's change history. It is keyed by line rather than by order, so orders can
    be arbitrarily large. Each batch appends its per-order deltas without reading the stored
    totals.
    """
    feed = silver_sales(read_landing_stream(spark, source, SALES_FEED, batch_bytes))
    deltas = _compute_line_deltas(feed)
    aggregations = dict.fromkeys(
        ["live_lines", "cancelled_lines", "quantity", "revenue"], F.sum
    )
    stream = Stream(Warehouse(spark, target), "order_totals")
    return stream.accumulate(
        deltas, "sls_ord_num", aggregations | {"last_changed_at": F.max}
    )


def count_hourly_violations(
    batch_df: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Count a batch's violations by hour and product, aggregating before the product lookup.

    Pre-aggregation reduces a skewed key (a best-selling or null product) to one row per hour before
    the join. Rows with a null change_id represent deliveries; the rest represent distinct changes.
    """
    counts = batch_df.groupBy("hour_start", "sls_prd_key").agg(
        F.count_if(F.isnull("change_id")).alias("delivered_rows"),
        F.count("change_id").alias("change_count"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_amount").alias("bad_amounts"),
    )
    joined = counts.join(
        known_products, F.col("sls_prd_key") == F.col("prd_key"), "left"
    )
    unknown_count = F.when(F.isnull("prd_key"), F.col("change_count")).otherwise(0)
    return joined.withColumn("unknown_products", unknown_count)


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    master_data: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update and return hourly counts of the sales feed's rows, distinct changes and violations.

    More rows than changes indicates duplicate deliveries. The violations are invalid order dates,
    invalid amounts and unknown products. Known products are snapshotted on the first run from
    `master_data`, a warehouse or a folder of extracts that defaults to the target.
    """
    stream = Stream(Warehouse(spark, target), "quality_monitor")
    layers = Layers(spark, master_data or target)
    known_products = stream.snapshot(
        "products", lambda: layers.silver(PRODUCTS).select("prd_key").distinct()
    )

    feed = read_landing_stream(spark, source, SALES_FEED, batch_bytes).select(
        "change_id",
        "sls_prd_key",
        hour_start("changed_at").alias("hour_start"),
        int_to_date("sls_order_dt").isNull().alias("bad_date"),
        violates_amount_rule(*SALES_MEASURES, allow_negative=True).alias("bad_amount"),
    )
    events = union_all([feed.dropDuplicates(["change_id"]), feed.select("hour_start")])
    count_cols = [
        "delivered_rows",
        "change_count",
        "bad_dates",
        "bad_amounts",
        "unknown_products",
    ]
    aggregations = dict.fromkeys(count_cols, F.sum)
    return stream.accumulate(
        events,
        "hour_start",
        aggregations,
        lambda df: count_hourly_violations(df, known_products),
    )
