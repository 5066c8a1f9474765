"""DuckDB SQL reference implementations of selected queries, written to be easy to verify rather than fast."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the SELECT statement for query ``name``, which reads from views of the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
