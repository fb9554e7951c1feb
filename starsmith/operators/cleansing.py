"""Row-level cleansing transformations. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import any_null
from starsmith.functions.dates import int_to_date, timestamp_literal

LOAD_TIMESTAMP_COL = "dwh_create_date"


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in `mapping`, in order, and rename them."""
    return df.select(*mapping).toDF(*mapping.values())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any business key column is null."""
    return df.where(~any_null(keys))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({col: F.trim(col) for col in cols})


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with a default per column."""
    return df.withColumns(
        {col: F.coalesce(col, F.lit(value)) for col, value in defaults.items()}
    )


def split_composite_key(
    df: DataFrame, col: str, parts: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Split a fixed-width composite key into columns.

    `parts` maps each output column to its 1-based start position and length; a length of None means
    the rest of the key. All parts are extracted from the original value, so one may replace `col`.
    """
    return df.withColumns(
        {
            name: F.substr(col, F.lit(start), None if length is None else F.lit(length))
            for name, (start, length) in parts.items()
        }
    )


def convert_int_dates(
    df: DataFrame, cols: Sequence[str], strict: bool = False
) -> DataFrame:
    """Convert yyyyMMdd integer columns to dates using `int_to_date`."""
    return df.withColumns({col: int_to_date(col, strict) for col in cols})


def add_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp audit column."""
    return df.withColumn(LOAD_TIMESTAMP_COL, timestamp_literal(load_time))
