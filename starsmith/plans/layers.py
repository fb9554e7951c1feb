"""Read access to bronze, silver and gold, whether materialized or derived on demand."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from starsmith.operators.changes import LAST_CHANGE_ID_COL
from starsmith.operators.cleansing import (
    LOAD_TIMESTAMP_COL,
    drop_null_keys,
    project_rename,
)
from starsmith.operators.joins import ForeignKey, enrich_left
from starsmith.operators.lookups import can_join_without_shuffle
from starsmith.operators.profiling import group_counts
from starsmith.plans import gold
from starsmith.plans.gold import DIM_CUSTOMERS, DIMENSIONS, Dimension, StarSchema
from starsmith.plans.silver import cleanse
from starsmith.plans.warehouse import BRONZE, DEFAULT_LOAD_TIME, SILVER, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.extracts import read_source
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.sources.staging import fits_broadcast, prepare_join_lookup, stage

_SALES_COLUMN_RENAMES = {
    old: new for old, new in gold.FACT_BUSINESS_NAMES.items() if old != new
}


class Layers:
    """Reader for the bronze, silver and gold layers of a job's `source` directory.

    The source is either a loaded warehouse, whose stored tables are read, or a directory of Parquet
    extracts, from which silver and gold are derived on the fly. The columns are the same in both
    cases; metadata columns such as the load timestamp are dropped. Stored gold reflects its last
    load; with `use_stored_gold=False`, it is derived from the current silver tables instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        load_time: datetime = DEFAULT_LOAD_TIME,
        use_stored_gold: bool = True,
    ):
        self.spark = spark
        self.load_time = load_time
        self._stored = Warehouse(spark, source)
        self.root = self._stored.root
        self._use_stored_gold = use_stored_gold

    def bronze(self, table_name: str) -> DataFrame:
        """Return one of the six raw tables."""
        table = self._stored.table(BRONZE, table_name)
        if table.exists():
            return table.read().select(*EXTRACT_SCHEMAS[table_name].fieldNames())
        return read_source(self.spark, self._stored.root, table_name)

    def silver(self, table_name: str) -> DataFrame:
        """Return one of the six cleansed tables."""
        table = self._stored.table(SILVER, table_name)
        if table.exists():
            return table.read().drop(LOAD_TIMESTAMP_COL, LAST_CHANGE_ID_COL)
        return cleanse(table_name, self.bronze(table_name), self.load_time)

    def sales_with(self, *required_cols: str) -> DataFrame:
        """Return the cleansed order lines that are non-null in all the given columns."""
        return drop_null_keys(self.silver(SALES), required_cols)

    def known_customer(self) -> ForeignKey:
        """Return the foreign key from order lines to the cleansed customers."""
        return ForeignKey("sls_cust_id", self.silver(CUSTOMERS), "cst_id")

    def known_product(self) -> ForeignKey:
        """Return the foreign key from order lines to all cleansed product versions."""
        return ForeignKey("sls_prd_key", self.silver(PRODUCTS), "prd_key")

    def dimension(
        self, dimension: Dimension, cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all or selected dimension columns, assigning surrogate keys only if selected."""
        cols = cols or [dimension.key, *dimension.attributes]
        if self._gold:
            return getattr(self._gold, dimension.name).select(*cols)
        if dimension is DIM_CUSTOMERS:
            inputs = self._customer_inputs()
            build = (
                gold.dim_customers
                if dimension.key in cols
                else gold.integrate_customers
            )
        else:
            inputs = [self.silver(PRODUCTS), self.silver(CATEGORIES)]
            build = (
                gold.dim_products if dimension.key in cols else gold.integrate_products
            )
        return build(*inputs).select(*cols)

    def dimensions(self) -> list[DataFrame]:
        """Return the product and customer dimensions, in that order."""
        if self._gold:
            return [self.dimension(dim) for dim in DIMENSIONS]
        return run_concurrently(
            self.spark, *(partial(self.dimension, dim) for dim in DIMENSIONS)
        )

    def star(
        self, read_often: bool = False, fact_cols: Sequence[str] = ("*",)
    ) -> StarSchema:
        """Return both dimensions and the fact table, with all or selected fact columns.

        With `read_often`, the fact table is staged if its joins need shuffles, so they run once.
        """
        if self._gold:
            return self._gold._replace(
                fact_sales=self._gold.fact_sales.select(*fact_cols)
            )
        products, customers = self.dimensions()
        sales = self.silver(SALES)
        facts = gold.fact_sales(sales, products, customers).select(*fact_cols)
        dim_tables = zip(DIMENSIONS, (products, customers))
        lookups = (
            dim_df.select(dim.natural_key, dim.key) for dim, dim_df in dim_tables
        )
        if read_often and not all(
            can_join_without_shuffle(sales, lookup) for lookup in lookups
        ):
            facts = stage(facts)
        return StarSchema(customers, products, facts)

    def named_lines(self) -> DataFrame:
        """Return the cleansed order lines with business column names, keeping natural keys."""
        natural_keys = {dim.sales_column: dim.natural_key for dim in DIMENSIONS}
        return project_rename(self.silver(SALES), _SALES_COLUMN_RENAMES | natural_keys)

    def facts(self, *dim_cols: str) -> DataFrame:
        """Return fact_sales with the given dimension columns in place of its two surrogate keys.

        A stored fact table is joined only to the requested dimensions. Otherwise the columns are
        added directly in the natural key joins, which takes two joins instead of four.
        """
        if self._gold:
            sales = self._gold.fact_sales
            foreign_keys = [
                ForeignKey(
                    dim.key, self.dimension(dim, [dim.key, *attributes]), dim.key
                )
                for dim in DIMENSIONS
                if (attributes := [col for col in dim_cols if col in dim.attributes])
            ]
        else:
            sales = self.silver(SALES).withColumnsRenamed(_SALES_COLUMN_RENAMES)
            foreign_keys = run_concurrently(
                self.spark,
                *(partial(self._natural_link, dim, dim_cols) for dim in DIMENSIONS),
            )
        return enrich_left(sales, foreign_keys).select(
            *_SALES_COLUMN_RENAMES.values(), *dim_cols
        )

    def _customer_inputs(self) -> list[DataFrame]:
        """Return the cleansed customers, demographics and locations.

        Each shuffle join samples the customers first. In that case they are staged unless already
        stored, to avoid recomputing the deduplication for every sample.
        """
        customers, *erp_dfs = map(self.silver, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
        skip_staging = (
            all(map(fits_broadcast, erp_dfs))
            or self._stored.table(SILVER, CUSTOMERS).exists()
        )
        return [customers if skip_staging else stage(customers), *erp_dfs]

    def _natural_link(
        self, dimension: Dimension, requested_cols: Sequence[str]
    ) -> ForeignKey:
        cols = [
            col
            for col in requested_cols
            if col in (dimension.key, *dimension.attributes)
        ]
        lookup = self.dimension(dimension, [dimension.natural_key, *cols]).toDF(
            "_match", *cols
        )
        if not cols:
            # This join adds no columns and only fans out rows, so the few duplicate keys suffice.
            duplicate_keys = group_counts(lookup, ["_match"], min_count=2)
            lookup = duplicate_keys.selectExpr(
                "explode(array_repeat(_match, int(row_count))) AS _match"
            )
        is_staged = dimension.key in cols
        return ForeignKey(
            dimension.sales_column,
            lookup if is_staged else prepare_join_lookup(lookup),
            "_match",
        )

    @cached_property
    def _gold(self) -> StarSchema | None:
        """Snapshot of the stored star schema, read once so keys stay consistent across loads."""
        return self._stored.star() if self._use_stored_gold else None
