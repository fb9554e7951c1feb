"""Data profiling: row counts, value frequencies and column statistics."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, total
from starsmith.operators.frames import union_all

NOMINAL_TEXT_WIDTH = 50


def _placeholder_rows(df: DataFrame, count: int) -> DataFrame:
    """Create one zero-weight row per index so empty tables still appear after aggregation."""
    return df.sparkSession.range(count, numPartitions=1).selectExpr(
        "int(id) AS _no", "0 AS weight"
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each table, including empty tables."""
    weighted_dfs = [
        df.selectExpr(f"{i} AS _no", "1 AS weight")
        for i, df in enumerate(tables.values())
    ]
    return (
        union_all(
            [*weighted_dfs, _placeholder_rows(weighted_dfs[0], len(weighted_dfs))]
        )
        .groupBy("_no")
        .agg(total("weight").alias("row_count"))
        .select(F.lit(list(tables))[F.col("_no")].alias("table_name"), "row_count")
    )


def group_counts(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    min_count: int = 1,
    name: str = "row_count",
) -> DataFrame:
    """Count rows per group, keeping groups with at least `min_count` rows. Nulls form a group."""
    counts = df.groupBy(*keys).agg(F.count("*").alias(name))
    return counts.where(F.col(name) >= min_count) if min_count > 1 else counts


def distinct_rows(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Return the distinct combinations of `cols`, treating nulls as equal."""
    return df.select(*cols).distinct()


def unpivot_columns(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` into (column_name, value) rows, with `keep` as the identifier columns."""
    return df.unpivot(list(keep), list(cols), "column_name", "value")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return value counts (column_name, value, row_count) for same-typed columns in one scan."""
    return group_counts(unpivot_columns(df, cols), ["column_name", "value"])


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute totals per table_name and column_name, with one scan per table and no row shuffle.

    The result includes position, data_type, row_count, null_count and, for strings, text_length.
    """

    def text_length_sql(col: str, dtype: str) -> str:
        return (
            f"coalesce(sum(length(`{col}`)), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = (f"""struct(
                '{name}' AS table_name, '{col}' AS column_name, {position} AS position,
                '{dtype}' AS data_type, count(*) AS row_count,
                count(*) - count(`{col}`) AS null_count, {text_length_sql(col, dtype)} AS text_length
            )""" for position, (col, dtype) in enumerate(df.dtypes, start=1))
        return df.selectExpr(f"array({', '.join(column_structs)}) AS totals").select(
            F.inline("totals")
        )

    return union_all(aggregate_table(name, df) for name, df in tables.items())


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row_count, null_count, distinct_count and text_length for each column.

    Only the distinct counts need a shuffle, which carries a column ID and the value as a string.
    """
    table_names = list(tables)

    def unpivot_table(table_index: int, df: DataFrame) -> DataFrame:
        values = ", ".join(f"string(`{col}`)" for col in df.columns)
        exploded = df.selectExpr(f"posexplode(array({values}))").where(
            "col IS NOT NULL"
        )
        return exploded.selectExpr(
            f"pos * {len(table_names)} + {table_index} AS _no", "col"
        )

    distinct_df = union_all(
        unpivot_table(i, df) for i, df in enumerate(tables.values())
    ).distinct()
    counts = group_counts(distinct_df, ["_no"], name="distinct_count").select(
        F.lit(table_names)[F.col("_no") % len(table_names)].alias("table_name"),
        (F.floor(F.col("_no") / len(table_names)) + 1).alias("position"),
        "distinct_count",
    )
    joined = column_totals(tables).join(counts, ["table_name", "position"], "left")
    return joined.fillna({"distinct_count": 0}).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    )


def _unpivot_by_type(df: DataFrame, first_no: int) -> DataFrame:
    """Unpivot mixed-type columns into a column index and one `as_<type>` column per data type."""
    cases = defaultdict(str)
    for i, field in enumerate(df.schema, start=first_no):
        cases[f"as_{field.dataType.typeName()}"] += f" WHEN {i} THEN `{field.name}`"
    index_expr = (
        f"explode(sequence({first_no}, {first_no + len(df.columns) - 1})) AS _no"
    )
    return df.selectExpr("*", index_expr).selectExpr(
        "_no",
        "1 AS weight",
        *(
            f"CASE _no {when_clauses} END AS {col}"
            for col, when_clauses in cases.items()
        ),
    )


def _as_text(values: Mapping[str, Column]) -> Column:
    string_values = {col: value.cast("string") for col, value in values.items()}
    return F.coalesce(
        *(
            F.substring_index(text, ".", 1) if col.startswith("as_timestamp") else text
            for col, text in string_values.items()
        )
    )


def profile_columns(
    tables: Mapping[str, DataFrame], text_width: int = NOMINAL_TEXT_WIDTH
) -> DataFrame:
    """Compute exact statistics for every column, scanning each table once.

    The result has one row per table_name and column_name, with
    - row_count, null_count and distinct_count (of non-null values);
    - min_value, max_value and top_value, compared in the column's native type and cast to string,
      with timestamps truncated to seconds; top_value is the mode, with ties going to the smallest;
    - top_count, the frequency of top_value;
    - for string columns only, blank_count (empty or all spaces), overlong_count (longer than
      `text_width`) and text_length (total length in code points).

    All statistics are derived from value frequencies, so a heavily skewed value costs one row.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        unpivoted_dfs.append(_unpivot_by_type(df, first_no=len(column_metadata)))
        column_metadata += [
            f"('{name}', '{col}', {dtype == 'string'})" for col, dtype in df.dtypes
        ]
    placeholders = _placeholder_rows(unpivoted_dfs[0], len(column_metadata)).selectExpr(
        "*", "string(NULL) AS as_string"
    )
    values_df = union_all([*unpivoted_dfs, placeholders])
    value_cols = [col for col in values_df.columns if col.startswith("as_")]
    frequencies = values_df.groupBy("_no", *value_cols).agg(F.sum("weight").alias("n"))

    metadata = F.expr(f"array({', '.join(column_metadata)})[_no]")
    table_name, column_name, is_string = (metadata[f"col{i}"] for i in (1, 2, 3))
    frequency, text = F.col("n"), F.col("as_string")
    is_not_null = F.expr(" OR ".join(f"{col} IS NOT NULL" for col in value_cols))
    mode = F.min(F.when(is_not_null, F.struct(-frequency, *value_cols)))
    statistics = {
        "table_name": table_name,
        "column_name": column_name,
        "row_count": total(frequency),
        "null_count": total(F.when(~is_not_null, frequency)),
        "distinct_count": F.count_if(is_not_null),
        "min_value": _as_text({col: F.min(col) for col in value_cols}),
        "max_value": _as_text({col: F.max(col) for col in value_cols}),
        "top_value": _as_text({col: mode[col] for col in value_cols}),
        "top_count": F.max(F.when(is_not_null, frequency).otherwise(0)),
        "blank_count": F.when(is_string, total(F.when(F.trim(text) == "", frequency))),
        "overlong_count": F.when(
            is_string, total(F.when(F.length(text) > text_width, frequency))
        ),
        "text_length": F.when(is_string, total(frequency * F.length(text))),
    }
    agg_exprs = (value.alias(name) for name, value in statistics.items())
    return frequencies.groupBy("_no").agg(*agg_exprs).drop("_no")
