"""Column helpers that use only built-in Spark functions."""

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sanitize_text(col: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(col).cast("string"), F.lit("")))


def ascii_lower(col: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(col, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_bound(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1))

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    return F.aggregate(bits, F.lit(0), advance)
