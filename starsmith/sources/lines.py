"""Parsing and validation of unquoted CSV lines delivered one per row.

The input has the columns file_name, line_no, source_table and line_text. Spark's CSV reader is
too lenient for validation (it accepts "+5" and "2024-1-5") and does not report which field is
invalid, so each field is matched against a strict pattern for its type before it is cast.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsmith.operators.frames import union_all

LINE_COLUMNS = ["file_name", "line_no", "source_table", "line_text"]
HEADER_LINE = 1

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def _cast_field_sql(position: int, column: StructField) -> str:
    """Build a SQL expression that casts a field, yielding null if it is empty or invalid."""
    text = f"get(fields, {position})"
    sql_type = column.dataType.simpleString()
    if sql_type == "string":
        return f"nullif({text}, '')"
    return rf"IF({text} RLIKE r'\A{_TYPE_PATTERNS[sql_type]}\z', try_cast({text} AS {sql_type}), NULL)"


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one source table's lines, adding the typed columns, `reason` and `bad_column`."""
    split_sql = r"split(regexp_replace(line_text, r'\r\z', ''), ',')"
    casts_sql = ", ".join(
        f"{_cast_field_sql(i, column)} AS {column.name}"
        for i, column in enumerate(schema)
    )
    bad_column_cases = " ".join(
        f"WHEN {name} IS NULL AND get(fields, {i}) != '' THEN '{name}'"
        for i, name in enumerate(schema.fieldNames())
    )
    # The two single-row generators block predicate pushdown, which keeps Spark from inlining
    # the split and the casts into every downstream filter.
    return (
        lines_df.selectExpr("*", f"explode(array({split_sql})) AS fields")
        .selectExpr("*", f"inline(array(struct({casts_sql})))")
        .selectExpr(
            "*",
            f"array_size(fields) IS DISTINCT FROM {len(schema)} AS misshapen",
            f"CASE WHEN misshapen THEN NULL {bad_column_cases} END AS bad_column",
            "IF(misshapen, 'field_count', nvl2(bad_column, 'bad_value', NULL)) AS reason",
        )
    )


class ParsedLines:
    """CSV lines split into accepted rows and rejected lines. Each file's header is skipped."""

    def __init__(self, lines_df: DataFrame, schemas: Mapping[str, StructType]):
        data_df = lines_df.where(F.col("line_no") != HEADER_LINE)
        source = F.col("source_table")
        self._schemas = schemas
        self._known = {
            name: _parse_lines(data_df.where(source == name), schemas[name])
            for name in schemas
        }
        self._unknown = data_df.where(~source.isin(*schemas))

    def accepted(self, name: str) -> DataFrame:
        """Return a source table's valid lines as typed rows, with file name and line number."""
        valid_df = self._known[name].where("reason IS NULL")
        return valid_df.selectExpr(
            "file_name", "line_no", *self._schemas[name].fieldNames()
        )

    def rejected(self) -> DataFrame:
        """Return the invalid lines unchanged, with `reason` and `bad_column` added.

        The reason is 'unknown_source', 'field_count' (also used for null lines) or 'bad_value'.
        For 'bad_value', `bad_column` names the first field that fails type validation.
        """
        unknown_df = self._unknown.selectExpr(
            "*", "'unknown_source' AS reason", "NULL AS bad_column"
        )
        results_df = union_all(
            df.selectExpr(*LINE_COLUMNS, "reason", "bad_column")
            for df in [*self._known.values(), unknown_df]
        )
        return results_df.where("reason IS NOT NULL")
