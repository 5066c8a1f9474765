"""Generic table maintenance: deduplication, daily restatements, upserts and schema evolution."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, row_number
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from touchledger.functions.parsing import parse_column


class DuplicateKeyError(ValueError):
    """Raised when a table about to be published contains a duplicate key."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Spark also applies the limit before the shuffle, so skewed groups are cheap."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], sequence_col: str = "load_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the first row loaded. Rows with a null in any key column are all kept."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    # A leading numeric hash lets the sort skip most full key comparisons.
    key_hash = expr(f"IF({has_null_key}, {sequence_col}, xxhash64({', '.join(keys)}))")
    return get_first_per_group(df, [key_hash, *keys], [sequence_col])


def get_latest_exports(
    df: DataFrame, day_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Return each day's rows from the latest export containing that day. Rows with a null day are all kept.

    If ``df`` is a subset of the delivered rows, ``among`` must provide the full set.
    """
    all_exports = df if among is None else among
    latest = all_exports.groupBy(col(day_col).alias("_day")).agg(
        expr("max(export_day) AS _latest")
    )
    # Safe to broadcast: one row per calendar day, regardless of input size.
    return df.join(
        broadcast(latest),
        expr(f"{day_col} = _day AND NOT export_day <=> _latest"),
        "left_anti",
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key, keeping unmatched target rows."""
    return (
        target.join(updates, list(keys), "left_anti")
        .select(target.columns)
        .unionByName(updates)
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``line_count`` and any extra aggregates, ignoring keys that contain nulls."""
    non_null_rows = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return (
        non_null_rows.groupBy(*keys)
        .agg(expr("count(*) AS line_count"), *aggregates)
        .filter("line_count > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` if the rows would violate a unique constraint on ``keys``."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{table_name} has a repeated key: {duplicate.asDict()}"
        )


def matches_schema(df: DataFrame, schema: StructType) -> bool:
    """Return whether ``df`` has every column in ``schema`` with the expected type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return all(actual_types.get(field.name) == field.dataType for field in schema)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast existing columns to the schema's types and add missing ones as nulls. Extra columns are kept."""
    actual_types = {field.name: field.dataType for field in df.schema}
    columns = [
        _conform_column(field, actual_types.get(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(
        *columns, *(name for name in actual_types if name not in schema.names)
    )


def _conform_column(target: StructField, actual_type: DataType | None) -> Column:
    if actual_type is None:
        return lit(None)
    if isinstance(actual_type, StringType) and actual_type != target.dataType:
        if isinstance(target.dataType, FractionalType):
            return parse_column(target.name, "string")
        return parse_column(target.name, target.dataType.simpleString())
    if isinstance(actual_type, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        return F.round(target.name)
    return col(target.name)
