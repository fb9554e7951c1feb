"""Helpers for unioning DataFrames and creating small ones from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column naming each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as audit entries or parameters.

    Converting through Arrow embeds the rows in the query plan, so no Python worker has to start.
    """
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
