"""Helpers for registering tables and views in the Spark SQL catalog."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsmith.sources.files import Folder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _paths_to_glob(paths: Sequence[str]) -> str:
    """Combine paths into one glob, since a catalog table can only have a single location."""
    if len(paths) == 1:
        return paths[0]
    parent = commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"


def database_has_location(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether an existing database is stored at `location`."""
    actual_location = spark.catalog.getDatabase(name).locationUri
    return Folder(spark, actual_location).uri() == Folder(spark, location).uri()


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. Raise ValueError if it exists at another location."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )
    if not database_has_location(spark, name, location):
        raise ValueError(
            f"the database {name} belongs to another warehouse; see name_warehouse"
        )


def register_external_table(
    spark: SparkSession, name: str, paths: Sequence[str], schema: StructType
) -> None:
    """Create an external Parquet table or update its location.

    Dependent views pick up the change without being redefined. The catalog entry is only recreated
    if the schema has changed, and dropping it deletes no files because the table is external.
    """
    location = _quote_sql_string(_paths_to_glob(paths))
    schema_ddl = schema.toDDL()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        existing_columns = spark.sql(f"DESCRIBE TABLE {name}").collect()
        if [f"{row.col_name}:{row.data_type}" for row in existing_columns] == [
            column.simpleString() for column in schema
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION {location}")


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a view that is re-evaluated on every read.

    The view is defined in SQL because one created from a DataFrame would stay pinned to the files
    its tables had at creation time.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def scan_table(
    spark: SparkSession, name: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Read a catalog table or view, optionally selecting only `cols`."""
    df = spark.table(name)
    return df if cols is None else df.select(*cols)
