"""Helpers for materializing intermediate results in storage that survives executor loss.

All data is written under the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starsmith.session import shuffle_partitions
from starsmith.sources.files import Folder

SMALL_TASK_BYTES = 8 << 20
MAX_SMALL_TASKS = 10_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEYS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]

_sizing_lock = threading.Lock()
_active_sizing_counts = Counter()
_original_settings = {}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    path = f"{_shared_folder(spark)}/{label}_{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec if set, and Zstandard otherwise."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a scratch directory and read it back.

    Like a checkpoint, this truncates the lineage and prevents recomputation. It also gives
    downstream plans column pruning and accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "stage")
    parquet_writer(df).mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the tables `df` reads, excluding those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < 1 << 62)


@contextmanager
def small_tasks_for(df: DataFrame) -> Iterator[None]:
    """Temporarily use small partitions, scaling the task count with the input size of `df`.

    Spark sizes tasks by compressed bytes, but the data takes far more memory in a hash table or
    sort. Safe to use from concurrent threads: the last to exit restores the session's settings.
    """
    spark = df.sparkSession
    input_bytes = _input_bytes(df)
    conf = spark.conf
    jvm_session = spark._jsparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = max(SMALL_TASK_BYTES, input_bytes // MAX_SMALL_TASKS)
    with _sizing_lock:
        current_settings = {
            key: conf.get(key, None)
            for key in [_INITIAL_PARTITIONS_KEY, *_PARTITION_SIZE_KEYS]
        }
        _original_settings.setdefault(jvm_session, current_settings)
        _active_sizing_counts[jvm_session] += 1
        conf.set(
            _INITIAL_PARTITIONS_KEY,
            max(shuffle_partitions(spark), 2 * input_bytes // task_bytes),
        )
        for key in _PARTITION_SIZE_KEYS:
            conf.set(
                key,
                min(task_bytes, parse_bytes(current_settings[key] or str(task_bytes))),
            )
    try:
        yield
    finally:
        with _sizing_lock:
            _active_sizing_counts[jvm_session] -= 1
            if not _active_sizing_counts[jvm_session]:
                del _active_sizing_counts[jvm_session]
                for key, value in _original_settings.pop(jvm_session).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def stage_summary(df: DataFrame) -> DataFrame:
    """Stage an aggregation whose cardinality grows with its input, using small tasks."""
    with small_tasks_for(df):
        return stage(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each action completes.

    They otherwise remain until a later garbage collection. Intended for `stage` calls whose
    shuffle data is much larger than their output.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike `stage`, this preserves partitioning and row order."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def min_heap_bytes(spark: SparkSession) -> int:
    """Return the heap size in bytes of the smallest JVM that must hold a broadcast."""
    sc = spark.sparkContext
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if sc._jsc.isLocal()
        else min(driver_heap, sc._jsc.sc().executorMemory() << 20)
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def prepare_join_lookup(df: DataFrame) -> DataFrame:
    """Stage the lookup side of a join unless it is already within the broadcast threshold.

    Spark overestimates the output of joins and aggregations by orders of magnitude, and would
    shuffle a large table instead of broadcasting a small lookup. Staging provides the actual size.
    """
    return df if fits_broadcast(df) else stage(df)
