"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmith.sources.schemas import SOURCE_SCHEMAS


def _to_arrow_table(rows, schema):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples, spread over several partitions."""
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_source(source_dir, tables):
    """Write a directory of Parquet extracts. Omitted tables are written with no rows."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            f"{source_dir}/{name}.parquet",
        )
    return str(source_dir)


def write_landing_file(source_dir, name, rows):
    """Add a Parquet file to a stream's landing directory."""
    landing_dir = Path(source_dir, name)
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, SOURCE_SCHEMAS[name]),
        landing_dir / f"{file_index}.parquet",
    )


def make_sale(
    order="O1", product="P1", customer=1, ordered=20250110, quantity=1, price=10
):
    """Build a valid raw order line."""
    return (
        order,
        product,
        customer,
        ordered,
        ordered,
        ordered,
        quantity * price,
        quantity,
        price,
    )


def customer(cst_id, first="Ada", last="Berg", create_date=None, key=None):
    """Build a raw customer record. The names are fictitious."""
    return cst_id, key or f"K{cst_id}", first, last, "S", "F", create_date


def change(change_id, day, change_type, record):
    """Build a change feed row timestamped on the given day of January 2026."""
    return change_id, datetime(2026, 1, day), change_type, *record


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def sql(source, query):
    """Run a DuckDB query over a directory of extracts and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SOURCE_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, source, query):
    columns, expected = sql(source, query)
    assert df.columns == columns
    actual = to_multiset(df)
    expected = to_multiset(expected)
    assert (actual - expected, expected - actual) == ({}, {})


def parallel_map(func, cases):
    """Apply a function to the cases concurrently, since tiny Spark jobs are latency-bound."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, cases))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
