"""Date conversions and calendar arithmetic, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `F.lit` would apply the Python process's time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def int_to_date(col_name: str, strict: bool = False) -> Column:
    """Parse an integer column as yyyyMMdd, returning null unless it is a valid eight-digit date.

    With `strict`, an eight-digit value that is not a valid date fails the query instead.

    Days 1 to 28 exist in every month, so they take an arithmetic fast path that is ten times
    faster than parsing. Other values fall back to the parser.
    """
    col = f"`{col_name}`"
    parse_fn = "to_date" if strict else "try_to_date"
    return F.expr(f"""
        CASE
            WHEN {col} < 10000000 OR {col} > 99999999 THEN NULL
            WHEN {col} % 100 >= 1 AND {col} % 100 <= 28
                AND {col} % 10000 >= 0101 AND {col} % 10000 <= 1228
            THEN make_date({col} div 10000, {col} % 10000 div 100, {col} % 100)
            ELSE {parse_fn}(string({col}), 'yyyyMMdd')
        END
    """)


def truncate_to_date(col: ColumnOrName) -> Column:
    """Cast to date, dropping the time component."""
    return as_column(col).cast("date")


def null_future_dates(col: ColumnOrName, as_of: date | datetime) -> Column:
    """Replace dates after `as_of` with null. Implausibly old dates are kept."""
    col = as_column(col)
    return F.when(col <= timestamp_literal(as_of), col)


def month_start(col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(col, "month")


def month_index(col: ColumnOrName) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return F.year(col) * 12 + F.month(col)


def hour_start(col: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would apply the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.day(col), F.hour(col), zero, zero
    )


def age_in_years(birthdate: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Compute age on `as_of`. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(col: ColumnOrName) -> Column:
        return F.year(col).cast("bigint") * 10_000 + F.month(col) * 100 + F.day(col)

    return F.floor((to_yyyymmdd(as_of) - to_yyyymmdd(birthdate)) / 10_000).cast("int")
