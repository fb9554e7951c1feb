"""Streaming query execution with exactly-once writes to the warehouse.

Source rows land as Parquet files in `<source>/<table>/`. A job processes all available data in
micro-batches of bounded size and then stops; the next run resumes from its checkpoint.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
number of keys, and is kept in RocksDB rather than on the executors' heaps.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsmith.operators.frames import create_small_df
from starsmith.operators.versions import latest_per_key
from starsmith.plans.warehouse import STREAMS, Warehouse
from starsmith.sources.staging import stage
from starsmith.sources.tables import Table

COMPACT_AFTER_BATCHES = 32
SMALL_FOLDER_BYTES = 64 << 20

_BATCH_ID_COLUMN = "dwh_batch_id"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream:
    """A named streaming job that manages its checkpoint and sinks in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._folder = warehouse.path(STREAMS, name)

    def append(self, df: DataFrame) -> DataFrame:
        """Append all available rows to the job's output folder and return the full output."""
        path = f"{self._folder}/output"
        self._run(df.writeStream.format("parquet").option("path", path))
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into the job's output table and return its rows."""
        output = KeyedTable(self.table("output"), keys, aggregated_df)
        self.for_each_batch(aggregated_df, output.upsert)
        return output.read()

    def accumulate(
        self,
        df: DataFrame,
        key: str,
        aggregations: Mapping[str, Callable[[str], Column]],
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Merge each transformed batch exactly once into per-key aggregates and return them.

        `aggregations` maps each column to an aggregate function, such as sum or max. A batch only
        appends its own partial aggregates, so keys absent from it add no cost.
        """

        def aggregate(input_df: DataFrame) -> DataFrame:
            return input_df.groupBy(key).agg(
                *(agg_fn(col).alias(col) for col, agg_fn in aggregations.items())
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stage the batch even on replay: Spark must compute every batch to advance its state.
            self.append_once(output, aggregate(transform(stage(batch_df))), batch_id)
            if len(output.folders()) > COMPACT_AFTER_BATCHES:
                output.full_refresh(aggregate(output.read()))

        output = self.table("output")
        empty_df = create_small_df(df.sparkSession, [], df.schema.toDDL())
        output.create(aggregate(transform(empty_df)).schema)
        self.for_each_batch(df, write_batch)
        return aggregate(output.read())

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each batch of new or updated rows to `write_batch`, which must be idempotent."""
        self._run(df.writeStream.outputMode("update").foreachBatch(write_batch))

    def append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table, unless an earlier attempt already committed it."""
        if table.marks().get(self.name) != batch_id:
            table.append_rows(df, {self.name: batch_id})

    def table(self, name: str) -> Table:
        """Return the named table in this job's folder."""
        return Table(self.warehouse.spark, f"{self._folder}/{name}")

    def snapshot(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a lookup snapshot, materialized on the first run and reused for every batch."""
        table = self.table(name)
        if not table.exists():
            table.full_refresh(build())
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        # A query copies the session config at startup, so the config can be restored right after.
        conf = self.warehouse.spark.conf
        added_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        for key in added_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            writer = writer.option("checkpointLocation", f"{self._folder}/checkpoint")
            query = writer.trigger(availableNow=True).start()
        finally:
            for key in added_keys:
                conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def compact_small_batches(table: Table, batch_id: int) -> None:
    """Periodically compact a table's small folders into one, without rereading large folders.

    Folders replaced in this run are deleted at the next compaction, giving readers time to finish.
    """
    if (batch_id + 1) % COMPACT_AFTER_BATCHES:
        return
    small_folders = [
        folder
        for folder in table.folders()
        if sum(table.file_sizes(folder)) < SMALL_FOLDER_BYTES
    ]
    if len(small_folders) > 1:
        table.free_unused()
        table.rewrite(small_folders, table.read(small_folders).hint("rebalance"))


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    Changed rows are appended, and reads select the latest row per key. Writes are therefore
    idempotent, and their cost scales with the batch rather than the table. Periodic compaction
    removes superseded rows.
    """

    def __init__(self, table: Table, keys: Sequence[str], template_df: DataFrame):
        self._table = table
        self._keys = list(keys)
        table.create(self._tagged(template_df, 0).schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update a batch of rows by key."""
        if len(self._table.folders()) >= COMPACT_AFTER_BATCHES:
            self._table.full_refresh(self._newest(self._table.read()).sort(*self._keys))
        self._table.append_rows(self._tagged(df, batch_id))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._table.read()).drop(_BATCH_ID_COLUMN)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, _BATCH_ID_COLUMN)

    @staticmethod
    def _tagged(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
