"""Test table storage, CSV I/O and staging of intermediate results."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsmith.plans.warehouse import SILVER, Warehouse
from starsmith.sources.catalog import register_external_table, publish_view, scan_table
from starsmith.sources.extracts import ingest_csv, write_csv
from starsmith.sources.files import Folder
from starsmith.sources.staging import checkpoint, create_scratch_folder, stage
from starsmith.sources.tables import Split, Table
from tests.support import to_multiset, make_df


@pytest.fixture
def table(spark, target):
    table = Table(spark, f"{target}/with space")
    table.full_refresh(spark.range(4), split_by=Split("parity", F.col("id") % 2))
    return table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_failed_refresh_preserves_rows_and_commit_metadata(spark, table):
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('made up')) AS id"
    )
    with pytest.raises(Exception, match="made up"):
        table.full_refresh(failing_df, marks={"load": 2})
    assert ids(table.read()) == [0, 1, 2, 3]
    assert table.marks() == {}


def test_refresh_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.full_refresh(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2, 3], [10, 11, 12, 13])
    (unused_folder,) = table.unused_folders()
    assert all(Path(unused_folder).name in file for file in snapshot_df.inputFiles())


def test_rewrite_preserves_other_partitions(spark, table):
    (odd_partition,) = table.folders_holding(lambda df: df.where("id = 3"))
    (even_partition,) = set(table.folders()) - {odd_partition}
    table.rewrite([odd_partition], spark.range(7, 8))
    assert ids(table.read()) == [0, 2, 7]
    assert even_partition in table.folders()


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, table):
    table.append_rows(make_df(spark, "note string, id bigint", [("new", 3)]))
    assert to_multiset(table.read().where("id = 3")) == to_multiset(
        [(3, None), (3, "new")]
    )
    with pytest.raises(TypeError, match="id is stored as"):
        table.append_rows(make_df(spark, "id string", [("3",)]))


def test_version_cannot_be_committed_twice(spark, target):
    versions = Folder(spark, target)
    versions.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        versions.add_text("1.json", "second")
    assert versions.read_text("1.json") == "first"


def test_catalog_table_and_view_reflect_data_and_schema_changes(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.define_tables(SILVER, {"numbers": StructType.fromDDL("id bigint")})
    table = warehouse.table(SILVER, "numbers")
    view = f"{warehouse.database(SILVER)}.doubled"
    publish_view(spark, view, f"SELECT id * 2 AS id FROM {table.catalog_name}")
    assert ids(scan_table(spark, view)) == []
    table.full_refresh(spark.range(2))
    assert ids(scan_table(spark, view)) == [0, 2]
    table.append_rows(spark.range(5, 6).withColumn("note", F.lit("new")))
    assert ids(scan_table(spark, view)) == [0, 2, 10]
    assert to_multiset(scan_table(spark, table.catalog_name, ["note"])) == to_multiset(
        zip([None, None, "new"])
    )


def test_register_external_table_does_not_replace_managed_table(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.define_tables(SILVER, {})
    name = warehouse.table(SILVER, "theirs").catalog_name
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, name, [target], StructType.fromDDL("other int"))
    assert ids(spark.table(name)) == [0, 1]


def test_relative_root_is_made_absolute_for_catalog_consistency(spark):
    assert Warehouse(spark, "sales/").root.endswith(f"{Path.cwd()}/sales")


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(str(tmp_path) in file for file in stage(session.range(3)).inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "stage")


@pytest.mark.parametrize("keep", [stage, checkpoint])
def test_intermediate_results_survive_loss_of_shuffle_and_cached_data(spark, keep):
    nondeterministic_expr = "reflect('java.util.UUID', 'randomUUID') AS token"
    materialized_df = keep(
        spark.range(20).selectExpr(nondeterministic_expr).repartition(3)
    )
    expected = to_multiset(materialized_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_multiset(materialized_df.select("token")) == expected


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


@pytest.mark.parametrize(
    ("characters", "options"),
    [(' a",\\\t#😀', {}), (' a",\\\n\r', {"multiLine": "true", "lineSep": "\n"})],
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, characters, options):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product(characters, repeat=size)
    ]
    texts += [None, "null", "a", "x" * 100_000, chr(0) + "a", chr(0xFEFF) + "a"]
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    rows = [(text, date(1500, 2, 28), timestamp, text) for text in texts] + [
        (None,) * 4
    ]
    original_df = make_df(
        spark, "a string, day date, moment timestamp_ntz, z string", rows
    )
    write_csv(original_df, f"{tmp_path}/rows")
    assert to_multiset(
        ingest_csv(spark, f"{tmp_path}/rows", original_df.schema, **options)
    ) == to_multiset(rows)


def test_csv_columns_are_read_by_position_with_any_line_ending(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'X,Y,Z\r\n1,"R" ,2011-07-01\r\n,,')
    schema = StructType.fromDDL("id int, line string, start timestamp_ntz")
    df = ingest_csv(spark, str(tmp_path), schema, quote="")
    assert to_multiset(df) == to_multiset(
        [(1, '"R" ', datetime(2011, 7, 1)), (None, None, None)]
    )
