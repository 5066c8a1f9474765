"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

GRAINS = ("day", "week", "month", "quarter", "year")


def sql_literal(value: date | datetime | timedelta) -> str:
    """Format a date, naive datetime or timedelta as a SQL literal."""
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return f"DATE '{value.isoformat()}'"


def in_date_range(date_col: str, start_date: date, end_date: date) -> Column:
    """Return a predicate for ``date_col`` between ``start_date`` and ``end_date``, inclusive."""
    return expr(
        f"{date_col} >= {sql_literal(start_date)} AND {date_col} <= {sql_literal(end_date)}"
    )


def period_start(date_col: str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return expr(date_col if grain == "day" else f"trunc({date_col}, '{grain}')")


def days_between(start: str, end: str) -> Column:
    """Return the difference between two timezone-naive expressions in fractional days of 86,400 seconds."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 86400")


def collect_distinct_days(df: DataFrame, date_col: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so they fit on the driver."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def on_days(date_col: str, days: Collection[date | None]) -> Column:
    """Return a predicate for ``date_col`` being in ``days``, where None matches null dates."""
    date_literals = ", ".join(sql_literal(value) for value in days if value)
    predicates = ([f"{date_col} IN ({date_literals})"] if date_literals else []) + (
        [f"{date_col} IS NULL"] if None in days else []
    )
    return expr(" OR ".join(predicates) or "false")


def build_date_spine(
    spark: SparkSession, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``, in a column named ``date_col``."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.selectExpr(
        f"date_add({sql_literal(start_date)}, CAST(id AS INT)) AS {date_col}"
    )
