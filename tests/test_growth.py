"""Scalability tests for shuffle volume and per-task data size, using synthetic data."""

import uuid
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from starsmith.analytics.customers import compute_rfm_metrics
from starsmith.definitions import get_definition_sql
from starsmith.jobs import discover_jobs
from starsmith.models import recommendations
from starsmith.operators.baskets import find_frequent_itemsets
from starsmith.operators.changes import apply_changes
from starsmith.operators.joins import ForeignKey, enrich_left, flag_missing_keys
from starsmith.plans import upkeep
from starsmith.plans.gold import DIM_CUSTOMERS
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import SILVER, Warehouse
from starsmith.sources import extracts, staging
from starsmith.sources.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_FEED
from starsmith.streaming import runtime
from tests.support import (
    assert_matches_sql,
    to_multiset,
    change,
    customer,
    make_df,
    write_landing_file,
    get_physical_plan,
    make_sale,
    write_source,
)
from tests.test_streaming import delete_last_commit

JOBS = discover_jobs()
LINES, BUYERS, ITEMS = 40_000, 400, 20


class StageMetrics(NamedTuple):
    """Stage metrics for one or more Spark actions, along with their result."""

    stages: list
    result: object

    def largest_shuffle(self):
        return max(stage.shuffleWriteRecords() for stage in self.stages)

    def fewest_tasks_on_lines(self):
        full_scans = [stage for stage in self.stages if stage.inputRecords() >= LINES]
        return min(
            stage.numTasks() for stage in full_scans if stage.shuffleWriteRecords()
        )


def collect_stage_metrics(spark, action):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # When the status store is full, Spark evicts skipped stages first; those ran no tasks.
    stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return StageMetrics(
        [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids],
        result,
    )


def session_with_broadcast_threshold(spark, threshold_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold_bytes)
    return session


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a source with few customers and products and a large, splittable sales file."""
    source_dir = tmp_path_factory.mktemp("shop")
    order_ids = [uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(LINES // 4)]
    sales = [
        make_sale(order_ids[i // 4], f"P{i % ITEMS}", i // 4 % BUYERS)
        for i in range(LINES)
    ]
    products = [(i, f"AB-CD-P{i}", "tent", 1, "M", None, None) for i in range(ITEMS)]
    customers = [customer(i) for i in range(1, BUYERS)]
    write_source(source_dir, {SALES: sales, PRODUCTS: products, CUSTOMERS: customers})
    path = source_dir / f"{SALES}.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=2_000)
    return str(source_dir)


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold is too low for the unpacked `shop` customers."""
    return session_with_broadcast_threshold(spark, 500)


@pytest.fixture
def assert_summed_in_small_tasks(spark, shop, monkeypatch):
    monkeypatch.setattr(staging, "SMALL_TASK_BYTES", 16_000, raising=False)

    def check(job_name):
        metrics = collect_stage_metrics(
            spark, lambda: JOBS[job_name](spark, shop).collect()
        )
        assert metrics.result and metrics.fewest_tasks_on_lines() >= 20

    return check


def test_order_totals_avoid_stateful_python_udfs_and_are_idempotent_on_replay(
    spark, tmp_path, target, monkeypatch
):
    plans = []
    original_for_each_batch = runtime.Stream.for_each_batch

    def spy_for_each_batch(stream, rows, write):
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        original_for_each_batch(stream, rows, write)

    monkeypatch.setattr(runtime.Stream, "for_each_batch", spy_for_each_batch)
    updates = [
        change(i, 1 + i // 20, "U", make_sale("A", quantity=i)) for i in range(1, 61)
    ]
    write_landing_file(tmp_path, SALES_FEED, updates[10:20] * 2)
    JOBS["stream_order_totals"](spark, str(tmp_path), target)
    delete_last_commit(target)
    for rows in (updates[:40], updates[:39:-1], updates[-1:]):
        write_landing_file(tmp_path, SALES_FEED, rows)
    totals = JOBS["stream_order_totals"](spark, str(tmp_path), target)
    assert to_multiset(totals) == to_multiset(
        [("A", 1, 0, 60, 600, datetime(2026, 1, 4))]
    )
    assert plans and not any("WithState" in plan for plan in plans)


def test_rfm_scores_aggregate_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("customer_rfm_scores")


def test_overlapping_small_task_contexts_preserve_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, "1m")
    original_conf = session.conf.getAll
    first, second = (staging.small_tasks_for(session.range(1)) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(conf_key) == str(1 << 20)
    assert session.conf.getAll == original_conf


def test_rfm_metrics_join_customers_after_aggregation(spark, shop):
    rfm_df = compute_rfm_metrics(Layers(spark, shop), date(2026, 1, 1))
    assert "sls_cust_id" not in get_physical_plan(rfm_df)
    assert to_multiset(rfm_df.select("order_count", "revenue")) == {
        (25, 1_000): BUYERS - 1
    }


def test_segments_aggregate_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("customer_segments")


@pytest.mark.parametrize("block", [4096, 3])
def test_recommendations_shuffle_candidates_once_and_match_across_block_sizes(
    spark, monkeypatch, block
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", block)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    purchases = session.range(500).selectExpr(
        "id div 5 AS customer_id", "id % 5 AS product_number"
    )
    rules = session.range(40).selectExpr(
        "id % 5 AS product_number", "id AS suggested", "1 - id / 100 AS confidence"
    )
    popular = make_df(
        session, "customer_id long, position int, product_number long, score int", []
    )
    metrics = collect_stage_metrics(
        session,
        lambda: to_multiset(recommendations.recommend(purchases, rules, popular, 2)),
    )
    expected = [(1, 5, 0.95), (2, 6, 0.94)]
    assert metrics.result == to_multiset(
        (customer_id, *entry) for customer_id in range(100) for entry in expected
    )
    assert sorted(stage.shuffleWriteRecords() for stage in metrics.stages)[-2] <= 400


def test_star_refresh_from_feeds_does_not_shuffle_facts(tight, shop, target):
    JOBS["reload_silver_table"](tight, shop, target, table=SALES)
    metrics = collect_stage_metrics(
        tight, lambda: JOBS["refresh_star_from_feeds"](tight, shop, target).count()
    )
    assert metrics.result == LINES and metrics.largest_shuffle() < LINES / 2


def test_activity_spells_aggregate_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("customer_activity_spells")


def test_repeat_purchase_prediction_aggregates_sales_in_small_tasks(
    assert_summed_in_small_tasks,
):
    assert_summed_in_small_tasks("predict_repeat_purchase")


def test_cohort_retention_aggregates_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("cohort_retention")


def test_flat_export_does_not_shuffle_sales(spark, shop):
    session = session_with_broadcast_threshold(spark, 2_000)
    metrics = collect_stage_metrics(
        session, lambda: JOBS["export_flat_sales"](session, shop)
    )
    assert metrics.largest_shuffle() < LINES / 2
    assert_matches_sql(metrics.result, shop, get_definition_sql("export_flat_sales"))


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_packed_lookup_handles_duplicate_null_and_unmatched_keys(spark, kind):
    session = session_with_broadcast_threshold(spark, 1_000)
    df = session.range(20_000).selectExpr("id", f"{kind}(nullif(id % 250, 7)) AS k")
    lookup = session.range(300).selectExpr(
        f"{kind}(nullif(IF(id > 280, 5, id % 200), 9)) AS key", "nullif(id % 3, 0) AS v"
    )
    joined = enrich_left(df, [ForeignKey("k", lookup, "key")])
    assert "Exchange hashpartitioning" not in get_physical_plan(joined)
    assert to_multiset(joined) == to_multiset(
        df.join(lookup, df.k == lookup.key, "left").drop("key")
    )


def test_infrequent_itemsets_are_pruned_before_items_are_shuffled(spark):
    # Any two baskets share at most one item, except for the three that contain only a and b.
    infrequent = spark.range(31**3).selectExpr(
        "id div 31 AS basket",
        "sha2(concat(id % 31, ' ', (id div 961 * (id % 31) + id div 31) % 31), 512) AS item",
    )
    frequent = make_df(
        spark,
        "basket long, item string",
        [(-i, item) for i in (1, 2, 3) for item in "ab"],
    )
    metrics = collect_stage_metrics(
        spark,
        lambda: to_multiset(find_frequent_itemsets(infrequent.union(frequent), 3)),
    )
    assert metrics.result == to_multiset([(["a", "b"], 3)])
    pair_stage = max(metrics.stages, key=lambda stage: stage.shuffleWriteRecords())
    assert pair_stage.shuffleWriteBytes() / pair_stage.shuffleWriteRecords() < 16


def test_erasure_shuffles_sales_only_to_partition_by_month(tight, shop, target):
    metrics = collect_stage_metrics(
        tight, lambda: JOBS["erase_deleted_customers"](tight, shop, target)
    )
    assert sum(stage.shuffleWriteRecords() >= LINES for stage in metrics.stages) == 2
    files = Path(target, "gold/fact_sales").rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_streaming_key_lookup_does_not_shuffle_sales(tight, shop, tmp_path, target):
    (tmp_path / SALES).mkdir()
    pq.write_table(
        pq.read_table(f"{shop}/{SALES}.parquet"), tmp_path / SALES / "0.parquet"
    )
    stream_job = JOBS["stream_fact_sales"]
    metrics = collect_stage_metrics(
        tight, lambda: stream_job(tight, str(tmp_path), target, master_data=shop)
    )
    assert any(stage.outputRecords() == LINES for stage in metrics.stages)
    assert metrics.largest_shuffle() < LINES / 2
    assert_matches_sql(metrics.result, shop, get_definition_sql("fact_sales"))


def test_attribute_lookup_does_not_shuffle_stored_facts(tight, shop, target):
    JOBS["load_gold"](tight, shop, target)
    metrics = collect_stage_metrics(
        tight, lambda: to_multiset(Layers(tight, target).facts("country", "category"))
    )
    assert metrics.result.total() == LINES and metrics.largest_shuffle() < LINES / 2


def test_foreign_key_check_does_not_shuffle_or_materialize_facts(tight, shop):
    metrics = collect_stage_metrics(
        tight, lambda: JOBS["check_fact_links"](tight, shop).collect()
    )
    assert (
        len(metrics.result) == LINES / BUYERS and metrics.largest_shuffle() < LINES / 2
    )
    assert max(stage.outputRecords() for stage in metrics.stages) < LINES


def test_gold_report_does_not_shuffle_or_materialize_facts(tight, shop):
    metrics = collect_stage_metrics(
        tight, lambda: to_multiset(JOBS["gold_quality_report"](tight, shop))
    )
    assert (3, "fact_sales", LINES, LINES / BUYERS, False) in metrics.result
    assert (
        max(
            metrics.largest_shuffle(),
            *(stage.outputRecords() for stage in metrics.stages),
        )
        < LINES / 2
    )


def test_product_report_aggregates_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("report_products")


def test_monthly_report_aggregates_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("report_sales_monthly")


def test_column_profile_counts_values_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("column_profile")


def test_compaction_does_not_rewrite_full_size_files(spark, shop, target, monkeypatch):
    monkeypatch.setattr(upkeep, "SMALL_FILE_LINES", LINES)
    JOBS["reload_silver_table"](spark, shop, target, table=SALES)
    table = Warehouse(spark, target).table(SILVER, SALES)
    (original_dir,) = table.folders()
    for _ in range(3):
        table.append_rows(table.read().limit(2))
    (month_stats,) = upkeep.compact_silver_sales(spark, target).collect()
    assert (month_stats.line_count, month_stats.file_count) == (LINES + 6, 2)
    assert original_dir in table.folders()


def test_customer_report_aggregates_sales_in_small_tasks(assert_summed_in_small_tasks):
    assert_summed_in_small_tasks("report_customers")


def test_apply_changes_shuffles_only_potentially_affected_rows(spark):
    session = session_with_broadcast_threshold(spark, 2_000)
    df = session.range(LINES).selectExpr("nullif(id div 2, 1) AS k", "0 AS v")
    changes = session.range(1_500).selectExpr(
        "id AS change_id",
        "0 AS changed_at",
        "'U' AS change_type",
        "id * 13 AS k",
        "1 AS v",
    )
    metrics = collect_stage_metrics(
        session, lambda: to_multiset(apply_changes(df, changes, ["k"]).select("k", "v"))
    )
    assert metrics.result == to_multiset(
        df.join(changes, "k", "left_anti").union(changes.select("k", "v"))
    )
    assert metrics.largest_shuffle() < LINES / 4


def test_rfm_metrics_do_not_broadcast_customer_ids(spark, shop):
    # The customer table exceeds this threshold, but its ID column alone does not.
    session = session_with_broadcast_threshold(
        spark, Path(shop, f"{CUSTOMERS}.parquet").stat().st_size // 2
    )
    rfm_df = compute_rfm_metrics(Layers(session, shop), date(2026, 1, 1))
    assert sorted(row.customer_id for row in rfm_df.collect()) == list(range(1, BUYERS))
    assert "Broadcast" not in get_physical_plan(rfm_df)


@pytest.mark.parametrize("later_lines", [10, LINES // 2])
def test_subsequent_batches_do_not_shuffle_or_rewrite_dimensions(
    tight, shop, tmp_path, target, later_lines
):
    def ingest_batch(batch, file_name):
        (tmp_path / SALES).mkdir(exist_ok=True)
        pq.write_table(batch, tmp_path / SALES / file_name)
        return JOBS["stream_fact_sales"](tight, str(tmp_path), target, master_data=shop)

    sales = pq.read_table(f"{shop}/{SALES}.parquet")
    ingest_batch(sales[later_lines:], "0.parquet")
    metrics = collect_stage_metrics(
        tight, lambda: ingest_batch(sales[:later_lines], "1.parquet")
    )
    assert sum(stage.outputRecords() for stage in metrics.stages) == later_lines
    assert metrics.largest_shuffle() < 10
    assert_matches_sql(metrics.result, shop, get_definition_sql("fact_sales"))


def test_surrogate_keys_are_checked_without_being_shuffled(spark):
    session = session_with_broadcast_threshold(spark, 20_000)
    df = session.range(LINES + 3).toDF("k")
    foreign_keys = {"missing": ForeignKey("k", session.range(LINES), "id")}
    metrics = collect_stage_metrics(
        session,
        lambda: to_multiset(flag_missing_keys(df, foreign_keys).where("missing")),
    )
    assert metrics.result == to_multiset((LINES + i, True) for i in range(3))
    assert metrics.largest_shuffle() < LINES / 20


@pytest.mark.parametrize("threshold", [-1, 20_000])
def test_integer_foreign_key_check_handles_negative_boundary_and_null_keys(
    spark, threshold
):
    session = session_with_broadcast_threshold(spark, threshold)
    parent_keys = [-(2**31), -65, -64, -1, 0, 63, 63, 64, 2**31 - 1]
    child_keys = [None, -(2**63), 2**63 - 1, 2**32, *parent_keys, *range(-130, 130)]
    foreign_keys = {
        "missing": ForeignKey(
            "k", make_df(session, "id int", zip([None, *parent_keys])), "id"
        )
    }
    flagged = flag_missing_keys(
        make_df(session, "k bigint", zip(child_keys)), foreign_keys
    )
    assert to_multiset(flagged) == to_multiset(
        (key, key not in parent_keys) for key in child_keys
    )


@pytest.mark.parametrize("odd", [[], [None, "", ' a,"b" ', "two\nlines"]])
def test_gzipped_extracts_round_trip_as_small_part_files(
    spark, shop, tmp_path, monkeypatch, odd
):
    monkeypatch.setattr(staging, "SMALL_TASK_BYTES", 16_000)
    sales = extracts.read_source(spark, shop, SALES)
    path = tmp_path / "lines.csv"
    sales = sales.union(
        make_df(spark, sales.schema, [make_sale(order) for order in odd])
    )
    options = extracts.write_gzipped_csv(sales, str(path))
    ingested = extracts.ingest_csv(spark, str(path), sales.schema, **options)
    assert to_multiset(ingested) == to_multiset(sales)
    sizes = [part.stat().st_size for part in path.glob("part-*")]
    assert len(sizes) >= 20 and sum(sizes) < 20 * LINES


def test_gold_report_materializes_only_keys_when_broadcast_is_disabled(
    no_broadcast, shop
):
    metrics = collect_stage_metrics(
        no_broadcast,
        lambda: to_multiset(JOBS["gold_quality_report"](no_broadcast, shop)),
    )
    assert (3, "fact_sales", LINES, LINES / BUYERS, False) in metrics.result
    assert max(stage.outputBytes() for stage in metrics.stages) < 3 * LINES


def test_customers_are_deduplicated_once_across_joins(no_broadcast, tmp_path):
    records = [customer(i % 10, f"Ada {i}") for i in range(1_000)]
    layers = Layers(no_broadcast, write_source(tmp_path, {CUSTOMERS: records}))
    metrics = collect_stage_metrics(
        no_broadcast, lambda: layers.dimension(DIM_CUSTOMERS)
    )
    assert sum(stage.inputRecords() == len(records) for stage in metrics.stages) == 1
    assert_matches_sql(metrics.result, tmp_path, get_definition_sql("dim_customers"))
