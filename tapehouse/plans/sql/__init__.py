"""DuckDB SQL reference implementations of the predefined queries, over views named after the input tables.

The statements favour readability, use joins and windows that would not scale, and share no code with
the Spark queries. A file named after a query computes its full result; the others compute the part of a
result that SQL can express. `$name` in a file expands to the subquery in `common/name.sql`.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the full result of the named query."""
    return (files(__name__) / f"{name}.sql").is_file()


def read_statement(name: str) -> str:
    """Read the named SQL file and recursively inline its `$name` subqueries."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{read_statement(f'common/{match[1]}')})", sql
    )
