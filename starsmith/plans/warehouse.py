"""Storage paths and catalog names for a warehouse's tables."""

import re
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starsmith.functions.dates import month_start
from starsmith.plans.gold import StarSchema
from starsmith.sources.catalog import create_database
from starsmith.sources.files import Folder
from starsmith.sources.schemas import SALES
from starsmith.sources.staging import create_scratch_folder
from starsmith.sources.tables import StagedBatch, Split, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LIVE_GOLD = "gold_live"
CONTROL = "control"
REJECTS = "rejects"
EXPORTS = "exports"
MODELS = "models"
STREAMS = "streams"

# Fixed timestamp that makes trial runs and read-only jobs reproducible.
DEFAULT_LOAD_TIME = datetime(2026, 1, 1)

MAX_ROWS_PER_FILE = 1_000_000

_CATALOG_NAME_FILE = "catalog_name.txt"


class Warehouse:
    """A set of tables under one root folder, stored as `<root>/<layer>/<table>`.

    Catalog names are `<root basename>_<layer>.<table>`, e.g. `sales_silver.crm_cust_info` for
    `/data/sales`, unless `set_name` overrides the prefix. If no root is given, a trial warehouse
    is created in a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, root).absolute_path()
            if root
            else create_scratch_folder(spark, "trial")
        )
        self._is_trial = not root

    def now(self, trial_time: datetime = DEFAULT_LOAD_TIME) -> datetime:
        """Return the current time in the session time zone, or `trial_time` in a trial run."""
        return (
            trial_time
            if self._is_trial
            else self.spark.sql("SELECT localtimestamp()").first()[0]
        )

    def set_name(self, name: str) -> None:
        """Set this warehouse's database prefix. It is set once and persists across sessions."""
        if not re.fullmatch(r"[a-z0-9_]+", name):
            raise ValueError("a warehouse's name has only a-z, digits and underscores")
        Folder(self.spark, self.root).add_text(_CATALOG_NAME_FILE, name)
        self._name = name

    @cached_property
    def _name(self) -> str:
        if Folder(self.spark, f"{self.root}/{_CATALOG_NAME_FILE}").exists():
            return Folder(self.spark, self.root).read_text(_CATALOG_NAME_FILE)
        return re.sub(r"[^a-z0-9]", "_", self.root.rpartition("/")[2].lower())

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table, model or stream."""
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        """Return the database name for a layer."""
        return f"{self._name}_{layer}"

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet.

        All writers partition silver sales by order month, and the star schema tables share commits.
        """
        is_sales = (layer, name) == (SILVER, SALES)
        is_star_table = layer == GOLD and name in StarSchema._fields
        monthly_layout = Split(
            "month", month_start("sls_order_dt"), max_file_rows=MAX_ROWS_PER_FILE
        )
        return Table(
            self.spark,
            self.path(layer, name),
            f"{self.database(layer)}.{name}",
            layout=monthly_layout if is_sales else None,
            shared_versions=(
                self.path(CONTROL, "star_versions") if is_star_table else None
            ),
        )

    def star(self) -> StarSchema | None:
        """Read the stored star schema as of a single commit, or return None if it is missing."""
        tables = [self.table(GOLD, name) for name in StarSchema._fields]
        return StarSchema(*Table.read_together(tables)) if tables[-1].exists() else None

    def define_tables(self, layer: str, schemas: Mapping[str, StructType]) -> None:
        """Create a layer and its tables with the given schemas, in storage and in the catalog.

        Existing tables keep their data.
        """
        create_database(self.spark, self.database(layer), f"{self.root}/{layer}")
        for name, schema in schemas.items():
            table = self.table(layer, name)
            table.create(schema)
            table.register()

    def recreate_tables(self, layer: str, schemas: Mapping[str, StructType]) -> None:
        """Like `define_tables`, but truncate existing tables and overwrite their schemas."""
        self.define_tables(layer, {})
        for name, schema in schemas.items():
            self.table(layer, name).publish(
                StagedBatch(schema, [], 0), {"load_no": None}
            )
        self.define_tables(layer, schemas)

    def attach(self) -> None:
        """Register all stored bronze, silver and gold tables, for a session without a metastore."""
        for layer in (BRONZE, SILVER, GOLD):
            self.define_tables(layer, {})
            for name in Folder(self.spark, f"{self.root}/{layer}").names("*"):
                if (table := self.table(layer, name)).exists():
                    table.register()
