"""SQL views that expose the star schema over the current silver tables.

Views are evaluated on every read and cannot materialize intermediate results, so they generate
surrogate keys differently from `assign_surrogate_key`, with the same result. Use them for ad-hoc
queries on fresh data; for repeated reporting on large tables, materialize gold with `load_gold`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.functions.text import UNKNOWN
from starsmith.operators.frames import create_small_df
from starsmith.operators.profiling import profile_columns
from starsmith.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_BUSINESS_NAMES,
    FACT_SALES,
    Dimension,
)
from starsmith.plans.layers import Layers
from starsmith.plans.loads import create_silver_tables, refresh_silver
from starsmith.plans.warehouse import LIVE_GOLD, SILVER, Warehouse
from starsmith.session import shuffle_partitions
from starsmith.sources.catalog import publish_view, scan_table
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_COLUMNS,
)

RANGES_PER_TASK = 4
HOT_KEY_COUNT = 16


def _column_aliases_sql(business_names: dict[str, str]) -> str:
    return ", ".join(f"{col} AS {name}" for col, name in business_names.items())


def _dimension_sql(dimension: Dimension, source_sql: str, num_tasks: int) -> str:
    """Build SQL that aliases a query's columns and assigns surrogate keys by range partitioning.

    The rows with the lowest hashes form a deterministic, uniform sample. Sorting it gives the
    boundaries of a few ranges per task, and rows are assigned to ranges by binary search. A key is
    the row's position in its range plus the sizes of all preceding ranges. Duplicates are collapsed
    into one row with a `copies` count and exploded again at the end, one block at a time.
    """
    range_bits = (RANGES_PER_TASK * num_tasks - 1).bit_length()
    search_steps = ", ".join(str(1 << bit) for bit in reversed(range(range_bits)))
    block_size = 65_536
    return f"""
        WITH distinct_rows AS (
            SELECT struct({", ".join(dimension.order)}) AS item, sum(copies) AS copies
            FROM (SELECT {_column_aliases_sql(dimension.business_names)}, copies FROM ({source_sql}))
            GROUP BY {", ".join(dimension.order)}
        ),
        fences AS (
            SELECT sort_array(collect_list(item))
            FROM (
                SELECT item FROM distinct_rows
                ORDER BY xxhash64(item, copies), item LIMIT {(1 << range_bits) - 1}
            )
        ),
        ranged AS (
            SELECT item, copies, aggregate(
                array({search_steps}), 0,
                (passed, step) -> passed + IF(try_element_at(fence, passed + step) <= item, step, 0)
            ) AS range_no
            FROM (SELECT *, (SELECT * FROM fences) AS fence FROM distinct_rows)
        ),
        offsets AS (
            SELECT range_no, sum(sum(copies)) OVER (ORDER BY range_no) - sum(copies) AS earlier
            FROM ranged
            GROUP BY range_no
        ),
        numbered AS (
            SELECT /*+ BROADCAST(offsets) */ item, copies,
                earlier + sum(copies) OVER (
                    PARTITION BY ranged.range_no ORDER BY item ROWS UNBOUNDED PRECEDING
                ) AS last_key
            FROM ranged JOIN offsets ON ranged.range_no <=> offsets.range_no
        )
        SELECT {dimension.key}, {", ".join(f"item.{col}" for col in dimension.attributes)}
        FROM numbered
        LATERAL VIEW explode(sequence(last_key - copies + 1, last_key, {block_size}L)) AS block_start
        LATERAL VIEW explode(sequence(block_start, least(block_start + {block_size - 1}, last_key)))
            AS {dimension.key}
    """


def _fact_sql(silver_db: str, gold_db: str, num_tasks: int) -> str:
    """Build SQL that looks up surrogate keys for order lines, salting the joins to avoid skew.

    Lines with a null key or one of the `HOT_KEY_COUNT` most frequent keys get one of `num_tasks`
    salts. Only the dimension rows for hot keys are replicated across all salts.
    """
    salt = f"pmod(hash({', '.join(SALES_COLUMNS)}), {num_tasks})"
    hot_key_ctes, salt_exprs, joins = [], [], []
    for dimension in DIMENSIONS:
        name, key = dimension.name, dimension.key
        natural_key = dimension.natural_key
        column = dimension.sales_column
        hot_keys = f"(SELECT * FROM hot_{name})"
        hot_key_ctes.append(f"""hot_{name} AS (
            SELECT collect_list({column}) FROM (
                SELECT {column} FROM {silver_db}.{SALES}
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT {HOT_KEY_COUNT}
            )
        )""")
        salt_exprs.append(
            f"IF(NOT array_contains({hot_keys}, {column}), 0, {salt}) AS {name}_salt"
        )
        joins.append(f"""LEFT JOIN (
            SELECT {key}, {natural_key}, explode(sequence(0, last_salt)) AS salt FROM (
                SELECT *, IF(array_contains({hot_keys}, {natural_key}), {num_tasks - 1}, 0) AS last_salt
                FROM {gold_db}.{name}
            )
        ) {name} ON {column} = {natural_key} AND {name}_salt = {name}.salt""")
    return f"""
        WITH {", ".join(hot_key_ctes)}
        SELECT {_column_aliases_sql(FACT_BUSINESS_NAMES)}
        FROM (SELECT *, {", ".join(salt_exprs)} FROM {silver_db}.{SALES}) {" ".join(joins)}
    """


def view_definitions(silver_db: str, gold_db: str, num_tasks: int) -> dict[str, str]:
    """Return the SQL for the three views in dependency order, using the given database names.

    Each view distributes its work over roughly `num_tasks` tasks. ERP rows are pre-aggregated, so
    a heavily duplicated row enters the join only once.
    """
    customers_sql = f"""
        SELECT *, coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}') AS resolved_gender,
            coalesce(people, 1) * coalesce(places, 1) AS copies
        FROM {silver_db}.{CUSTOMERS}
        LEFT JOIN (
            SELECT cid AS cst_key, bdate, gen, count(*) AS people
            FROM {silver_db}.{DEMOGRAPHICS} GROUP BY cid, bdate, gen
        ) USING (cst_key)
        LEFT JOIN (
            SELECT cid AS cst_key, cntry, count(*) AS places
            FROM {silver_db}.{LOCATIONS} GROUP BY cid, cntry
        ) USING (cst_key)
    """
    products_sql = f"""
        SELECT *, 1 AS copies
        FROM {silver_db}.{PRODUCTS} LEFT JOIN {silver_db}.{CATEGORIES} ON cat_id = id
        WHERE prd_end_dt IS NULL
    """
    return {
        DIM_CUSTOMERS.name: _dimension_sql(DIM_CUSTOMERS, customers_sql, num_tasks),
        DIM_PRODUCTS.name: _dimension_sql(DIM_PRODUCTS, products_sql, num_tasks),
        FACT_SALES: _fact_sql(silver_db, gold_db, num_tasks),
    }


def publish_views(warehouse: Warehouse) -> dict[str, str]:
    """Create the views and any missing silver tables, and return the views' catalog names.

    Parallelism is based on the session's shuffle partition count; republish if that increases.
    """
    create_silver_tables(warehouse)
    warehouse.define_tables(LIVE_GOLD, {})
    database = warehouse.database(LIVE_GOLD)
    num_tasks = shuffle_partitions(warehouse.spark)
    definitions = view_definitions(warehouse.database(SILVER), database, num_tasks)
    for name, sql in definitions.items():
        publish_view(warehouse.spark, f"{database}.{name}", sql)
    return {name: f"{database}.{name}" for name in definitions}


def publish_gold_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Publish the star schema as views for SQL users, then load the underlying silver tables.

    Returns a profile of the views after the load: each column's position, row count, null count
    and distinct count.
    """
    warehouse = Warehouse(spark, target)
    view_names = publish_views(warehouse)
    refresh_silver(warehouse, Layers(spark, source).bronze, load_time)

    views = {
        name: scan_table(spark, catalog_name)
        for name, catalog_name in view_names.items()
    }
    columns = [
        {"table_name": name, "column_name": col, "position": position}
        for name, view in views.items()
        for position, col in enumerate(view.columns, start=1)
    ]
    return (
        create_small_df(
            spark, columns, "table_name string, column_name string, position int"
        )
        .join(profile_columns(views), ["table_name", "column_name"])
        .withColumnRenamed("table_name", "view_name")
        .select(
            "view_name",
            "column_name",
            "position",
            "row_count",
            "null_count",
            "distinct_count",
        )
    )
