"""Column functions for standardizing codes, labels and identifiers.

In this module, "space" means U+0020 only (tabs and no-break spaces are preserved), and case folding
applies to ASCII letters only, so results do not depend on the locale or Unicode version.
"""

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column

UNKNOWN = "n/a"

Side = Literal["leading", "trailing", "both"]


def _ascii_upper(text: Column | str) -> Column:
    return F.translate(F.lit(text), ascii_lowercase, ascii_uppercase)


def fold(col: ColumnOrName) -> Column:
    """Normalize a string for comparison by trimming spaces and uppercasing ASCII letters."""
    return _ascii_upper(F.trim(col))


def normalize_join_key(col: ColumnOrName) -> Column:
    """Return a join key that ignores case and trailing spaces, as many database collations do."""
    return _ascii_upper(F.rtrim(col))


def decode_codes(
    col: ColumnOrName, mapping: Mapping[str, str], default: str | Column = UNKNOWN
) -> Column:
    """Map codes to labels, ignoring case and surrounding spaces.

    Null and unmapped codes become `default`.
    """
    normalized = {
        code.strip(" ").encode().upper().decode(): label
        for code, label in mapping.items()
    }
    label_map = F.create_map(
        *(F.lit(text) for entry in normalized.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(label_map, fold(col)), F.lit(default))


def map_synonyms(
    col: ColumnOrName,
    synonyms: Mapping[str, Iterable[str]],
    default: str | Column = UNKNOWN,
) -> Column:
    """Map each variant listed in `synonyms` to its canonical label."""
    mapping = {
        variant: label for label, variants in synonyms.items() for variant in variants
    }
    return decode_codes(col, mapping, default)


def standardize_values(
    col: ColumnOrName, synonyms: Mapping[str, Iterable[str]], blank_value: str = UNKNOWN
) -> Column:
    """Map known variants to their canonical label and leave other values unchanged.

    Null, empty and space-only values become `blank_value`.
    """
    col = as_column(col)
    return F.when(
        F.trim(col) != "", map_synonyms(col, synonyms, default=col)
    ).otherwise(blank_value)


def strip_prefix(col: ColumnOrName, prefix: str) -> Column:
    """Remove one leading occurrence of `prefix`, ignoring case."""
    col = as_column(col)
    has_prefix = _ascii_upper(F.substring(col, 1, len(prefix))) == _ascii_upper(prefix)
    return F.when(has_prefix, F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def remove_separator(col: ColumnOrName, separator: str) -> Column:
    """Remove every occurrence of `separator`."""
    return F.replace(col, F.lit(separator))


def coalesce_known(cols: Sequence[ColumnOrName], sentinel: str = UNKNOWN) -> Column:
    """Return the first value that is neither null nor `sentinel`, falling back to `sentinel`."""
    sentinel_col = F.lit(sentinel)
    return F.coalesce(*(F.nullif(col, sentinel_col) for col in cols), sentinel_col)


def has_outer_space(col: ColumnOrName, side: Side = "both") -> Column:
    """Return true if the value has a space on the given side; "both" matches either end."""
    col = as_column(col)
    trim = {"leading": F.ltrim, "trailing": F.rtrim, "both": F.trim}[side]
    return col != trim(col)
