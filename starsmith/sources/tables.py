"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory empties it first, so a failed write destroys the table. Instead,
each write goes to a new directory under `data/`, and a numbered manifest under `versions/` then
lists the directories that make up the table. Readers use the latest manifest.

Writes never delete data, so a DataFrame keeps reading the snapshot it was created from until
`Table.free_unused` is called. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsmith.sources.catalog import database_has_location, register_external_table
from starsmith.sources.files import Folder
from starsmith.sources.staging import parquet_writer

CommitMetadata = Mapping[str, Any]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Split:
    """A partition spec with one `<name>=<value>` directory per value of an expression.

    Without `gather`, each task writes a file for every partition value it sees. With it, rows are
    rebalanced first to avoid small files; a skewed value is still spread across multiple tasks.
    """

    name: str
    value: Column
    gather: bool = True
    max_file_rows: int | None = None

    @staticmethod
    def value_of(folder: str) -> str | None:
        """Return a directory's partition value as a string, or None for the null partition."""
        value = folder.partition("=")[2]
        return None if value == _NULL_PARTITION else value


@dataclass(frozen=True)
class StagedBatch:
    """Data that has been written to a table's storage but not yet committed."""

    schema: StructType
    folders: list[str]
    row_count: int


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at `path`.

    If `catalog_name` has been registered, the catalog entry is updated on every commit.

    The write methods share two options. `marks` is commit metadata: small JSON values, such as a
    load ID, that are committed with the data and carried forward so that a restarted job can
    detect completed work. `split_by` partitions the data so that `rewrite` can later replace
    individual partitions; it defaults to `layout`.

    Tables with the same `shared_versions` directory can be published atomically and read from a
    consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_name: str | None = None,
        layout: Split | None = None,
        shared_versions: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.catalog_name = catalog_name
        self.layout = layout
        self._versions = Folder(spark, shared_versions or f"{path}/versions")
        self._member = path.rpartition("/")[2] if shared_versions else None

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._current().number > 0

    def marks(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata key."""
        return self._current().marks

    def folders(self) -> list[str]:
        """Return the current version's data directories, relative to `data/`."""
        return self._current().folders

    def folders_for(self, values: Collection[str | None]) -> list[str]:
        """Return the directories that may contain these partition values, pruning by name only."""
        return [
            folder
            for folder in self.folders()
            if "=" not in folder or Split.value_of(folder) in values
        ]

    def file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each Parquet file in a data directory."""
        return Folder(self.spark, self._data_path(folder)).file_sizes("*.parquet")

    def unused_folders(self) -> list[str]:
        """Return the full paths of data directories not referenced by the current version."""
        referenced, candidates = set(self.folders()), []
        partitioned_write_ids = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        for write_id in Folder(self.spark, f"{self.path}/data").names("*"):
            if write_id in partitioned_write_ids:
                partitions = Folder(self.spark, self._data_path(write_id)).names("*=*")
                candidates += [f"{write_id}/{partition}" for partition in partitions]
            else:
                candidates.append(write_id)
        return [
            self._data_path(folder) for folder in candidates if folder not in referenced
        ]

    def free_unused(self) -> list[str]:
        """Delete unreferenced directories written by this run and return those from earlier runs.

        A run only deletes data that it created, so the returned paths are left to a retention job.
        """
        folders = {path: Folder(self.spark, path) for path in self.unused_folders()}
        return [path for path, folder in folders.items() if not folder.remove_if_own()]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only `folders`. Later commits do not affect the result."""
        return self._read(self._current(), folders)

    def folders_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the directories containing at least one row selected by `filter_fn`."""
        relative_path = F.substring_index("_metadata.file_path", "/data/", -1)
        df = self.read().withColumn(
            "_folder", F.replace(relative_path, "_metadata.file_name")
        )
        folders_df = filter_fn(df).select("_folder").distinct()
        return [unquote(folder).rstrip("/") for (folder,) in folders_df.collect()]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(StagedBatch(schema, [], 0))

    def register(self) -> None:
        """Register the table in the Spark SQL catalog as `catalog_name`."""
        version = self._current()
        register_external_table(
            self.spark, self.catalog_name, self._paths(version.folders), version.schema
        )

    def full_refresh(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        split_by: Split | None = None,
    ) -> StagedBatch:
        """Overwrite the table's data and schema, so that rerunning a load is idempotent."""
        batch = self.write(df, split_by)
        self.publish(batch, marks)
        return batch

    def append_rows(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        split_by: Split | None = None,
    ) -> StagedBatch:
        """Append rows without modifying existing files, creating the table if necessary."""
        return self.rewrite([], df, marks, split_by)

    def rewrite(
        self,
        folders: Sequence[str],
        df: DataFrame,
        marks: CommitMetadata | None = None,
        split_by: Split | None = None,
    ) -> StagedBatch:
        """Replace the data in `folders` with `df`, leaving all other files unchanged.

        Schemas are merged by column name. Columns missing from either side are read as null.
        """
        base_version = self._current()
        schema = _merge_schemas(base_version.schema, df.schema)
        batch = self.write(df, split_by)
        replaced = set(folders)
        retained = [folder for folder in base_version.folders if folder not in replaced]
        self._commit(base_version, schema, retained + batch.folders, marks)
        return batch

    def set_marks(self, marks: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        base_version = self._current()
        self._commit(base_version, base_version.schema, base_version.folders, marks)

    def write(self, df: DataFrame, split_by: Split | None = None) -> StagedBatch:
        """Write an uncommitted batch that readers cannot see yet (step one of `full_refresh`)."""
        write_id = uuid.uuid4().hex
        observation = Observation()
        schema = df.schema
        Folder(self.spark, self._data_path(write_id)).reserve()
        split_by = split_by or self.layout
        if split_by is not None:
            df = df.select("*", split_by.value.alias(split_by.name))
            df = df.hint("rebalance", split_by.name) if split_by.gather else df
        writer = parquet_writer(df.observe(observation, F.count("*").alias("rows")))
        if split_by is None:
            writer.parquet(self._data_path(write_id))
            folders = [write_id]
        else:
            if split_by.max_file_rows:
                writer = writer.option("maxRecordsPerFile", split_by.max_file_rows)
            writer.partitionBy(split_by.name).parquet(self._data_path(write_id))
            partitions = Folder(self.spark, self._data_path(write_id)).names("*=*")
            folders = [f"{write_id}/{partition}" for partition in partitions]
        row_count = observation.get["rows"]
        return StagedBatch(schema, folders if row_count else [], row_count)

    def publish(self, batch: StagedBatch, marks: CommitMetadata | None = None) -> None:
        """Commit a staged batch, replacing the table's contents (step two of `full_refresh`)."""
        self._commit(self._current(), batch.schema, batch.folders, marks)

    @staticmethod
    def publish_together(
        batches: Mapping["Table", StagedBatch], marks: CommitMetadata | None = None
    ) -> None:
        """Publish batches in one atomic commit. The tables must share a versions directory."""
        first_table = next(iter(batches))
        version_number, manifest = first_table._latest()
        for table, batch in batches.items():
            base_version = table._version_in(version_number, manifest)
            manifest = table._updated(
                manifest, base_version, batch.schema, batch.folders, marks
            )
        first_table._add_version(version_number + 1, manifest)
        for table in batches:
            table._follow_in_catalog()

    @staticmethod
    def read_together(tables: Sequence["Table"]) -> list[DataFrame]:
        """Read tables as of the same commit. The tables must share a versions directory."""
        latest_commit = tables[0]._latest()
        return [table._read(table._version_in(*latest_commit)) for table in tables]

    def _read(
        self, version: _TableVersion, folders: Sequence[str] | None = None
    ) -> DataFrame:
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        paths = self._paths(version.folders if folders is None else folders)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _paths(self, folders: Sequence[str]) -> list[str]:
        if folders:
            return [self._data_path(folder) for folder in folders]
        Folder(self.spark, f"{self.path}/empty").create()
        return [f"{self.path}/empty"]

    def _latest(self) -> tuple[int, dict]:
        file_name = self._versions.last_name("*.json")
        if file_name is None:
            return 0, {}
        return int(file_name.removesuffix(".json")), json.loads(
            self._versions.read_text(file_name)
        )

    def _version_in(self, version_number: int, manifest: dict) -> _TableVersion:
        entry = manifest.get(self._member) if self._member else manifest
        if not entry:
            return _TableVersion()
        return _TableVersion(
            version_number,
            StructType.fromJson(entry["schema"]),
            entry["folders"],
            entry["marks"],
        )

    def _current(self) -> _TableVersion:
        return self._version_in(*self._latest())

    def _updated(
        self,
        manifest: dict,
        base_version: _TableVersion,
        schema: StructType,
        folders: list[str],
        marks: CommitMetadata | None,
    ) -> dict:
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "marks": {**base_version.marks, **(marks or {})},
        }
        return {**manifest, self._member: entry} if self._member else entry

    def _add_version(self, version_number: int, manifest: dict) -> None:
        self._versions.add_text(f"{version_number:012}.json", json.dumps(manifest))

    def _commit(
        self,
        base_version: _TableVersion,
        schema: StructType,
        folders: list[str],
        marks: CommitMetadata | None,
    ) -> None:
        version_number, manifest = (
            self._latest() if self._member else (base_version.number, {})
        )
        self._add_version(
            version_number + 1,
            self._updated(manifest, base_version, schema, folders, marks),
        )
        self._follow_in_catalog()

    def _follow_in_catalog(self) -> None:
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            database = self.catalog_name.partition(".")[0]
            layer_path = self.path.rpartition("/")[0]
            if database_has_location(self.spark, database, layer_path):
                self.register()


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    fields = {column.name: column for column in existing_schema.toNullable()}
    for column in incoming_schema.toNullable():
        existing = fields.setdefault(column.name, column)
        if existing.dataType != column.dataType:
            raise TypeError(
                f"{column.name} is stored as {existing.dataType}, not {column.dataType}"
            )
    return StructType(list(fields.values()))
