"""Reference implementations of the queries in plain DuckDB SQL, written to be easy to verify rather than fast.

Each file in ``sql/`` is one SELECT. It may read the landed feeds and reference the other files by name.
"""

import re
from functools import cache
from importlib import resources


@cache
def load_definitions() -> dict[str, str]:
    """Return the text of every SQL file, keyed by name."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def build_statement(name: str) -> str:
    """Build a statement for the named definition that depends only on the feeds."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the definitions that ``query`` depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in load_definitions() and name not in ctes:
                add_dependencies(load_definitions()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{load_definitions()[name]})"

    add_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + "\n" + query
