"""Lenient type casting for text feeds: malformed values become null instead of raising an error.

Spark's built-in casts trim whitespace and accept partial dates, so each cast is guarded by a regex.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, regexp_replace

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS = {"date": _DATE_PATTERN, "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d"}
_INTEGER_PATTERN = r"-?\d+(\.0)?"
_INTEGER_TYPES = ("smallint", "int", "bigint")
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def parse_column(name: str, data_type: str) -> Column:
    """Parse the string column ``name`` as ``data_type``. For strings, '' and 'nan' become null."""
    quoted_name = f"`{name}`"
    if data_type == "string":
        return expr(
            f"CASE WHEN {quoted_name} NOT IN ('', 'nan') THEN {quoted_name} END"
        )
    if data_type in _INTEGER_TYPES:
        pattern = _INTEGER_PATTERN
        value = f"substring_index({quoted_name}, '.', 1)"
    elif data_type in _PATTERNS:
        pattern, value = _PATTERNS[data_type], quoted_name
    else:
        raise ValueError(f"cannot parse {name} as {data_type}")
    return expr(
        rf"CASE WHEN {quoted_name} RLIKE r'\A{pattern}\z' THEN try_cast({value} AS {data_type}) END"
    )


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace each string column in ``types`` with its parsed value. Columns missing from ``df`` are skipped."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: parse_column(name, data_type)
            for name, data_type in types.items()
            if name in existing_cols
        }
    )


def trim_to_null(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(regexp_replace(name, _TRIM_PATTERN, ""), lit(""))
