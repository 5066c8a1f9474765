"""Evaluate the plain SQL definitions with DuckDB and compare Spark results against them."""

import math
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from touchledger.queries.plain_sql import load_definitions
from touchledger.sources.schemas import DELIVERY_DAY_COLUMNS, FEED_SCHEMAS

Rows = Sequence[Mapping[str, object]]


class SqlResults:
    """Results of the SQL definitions over one folder of feeds, each materialized once on first use."""

    def __init__(self, folder: str):
        self._folder = folder
        self._database = duckdb.connect()
        self._definitions = dict(load_definitions())
        self._computed: set[str] = set()
        for feed in FEED_SCHEMAS:
            path = Path(folder, f"{feed}.parquet")
            self._database.execute(
                f"CREATE TABLE {feed} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def a_week_ago(self) -> "SqlResults":
        """Return the results as of the 2025-11-24 run, using only data delivered by then."""
        previous = SqlResults(self._folder)
        previous._definitions = {
            name: sql.replace("2025-12-01", "2025-11-24")
            for name, sql in load_definitions().items()
        }
        previous._database.execute(
            "DELETE FROM user_docs WHERE created_at >= TIMESTAMP '2025-11-23 23:00:00'"
        )
        for feed, day_column in DELIVERY_DAY_COLUMNS.items():
            previous._database.execute(
                f"DELETE FROM {feed} WHERE {day_column} > DATE '2025-11-24'"
            )
        return previous

    def without(self, condition: str, *feeds: str) -> "SqlResults":
        """Return new results with the rows matching ``condition`` excluded from the given feeds."""
        filtered = SqlResults(self._folder)
        for feed in feeds:
            filtered._database.execute(f"DELETE FROM {feed} WHERE {condition}")
        return filtered

    def __getitem__(self, name: str) -> list[dict]:
        return self.select(f"SELECT * FROM {name}")

    def select(self, sql: str) -> list[dict]:
        """Run a query against the feeds and definitions and return its rows."""
        self._compute_inputs(sql)
        result = self._database.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]

    def _compute_inputs(self, sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in self._definitions and name not in self._computed:
                self._compute_inputs(self._definitions[name])
                self._database.execute(
                    f"CREATE TABLE {name} AS {self._definitions[name]}"
                )
                self._computed.add(name)


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that the rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Mapping[str, object]) -> tuple:
    values = [value for _, value in sorted(row.items())]
    exact_key = [
        ("", "") if value is None or isinstance(value, float) else ("set", str(value))
        for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
