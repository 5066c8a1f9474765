"""Small helpers for building expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def as_column(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def stack(
    rows: Mapping[str, Sequence[str]], label_col: str, *value_cols: str
) -> Column:
    """Generate one row per entry, with its key in ``label_col`` and its SQL expressions in ``value_cols``."""
    stack_args = ", ".join(
        f"'{name}', {', '.join(expressions)}" for name, expressions in rows.items()
    )
    return expr(
        f"stack({len(rows)}, {stack_args}) AS ({', '.join([label_col, *value_cols])})"
    )
