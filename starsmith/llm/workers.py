"""Helpers for running this package's Python code on Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName
from starsmith.llm.batches import iter_slices
from starsmith.llm.columns import sanitize_text
from starsmith.sources.files import Folder
from starsmith.sources.staging import create_scratch_folder

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    With Spark's default limit, document batches use much of a small executor's free memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    with _ship_lock:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` has already shipped it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    filename = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    Folder(spark, folder).add_bytes(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{filename}")
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply `func` as an Arrow UDF to row slices of the text column and any extra columns.

    `func` never receives null text. Each slice holds at most a few megabytes, or a single text.
    """
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )
