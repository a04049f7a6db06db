"""Named jobs over the landed tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame.  The SQL files in
``sonarch/plans/sql`` state the same results for a second engine (DuckDB),
used by the tests.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_statement(name: str) -> str | None:
    """The DuckDB statement of what job ``name`` returns, when one exists."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def sql_statement_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
