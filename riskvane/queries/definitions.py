"""Readable reference implementations of the queries in DuckDB SQL, which the tests compare against.

`sql/<query>.sql` references the input tables by name. A `${name}` placeholder expands to the
query or `sql/shared` fragment of that name, wrapped in parentheses.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_query_sql(name: str) -> str:
    """Load the named query as a self-contained SQL statement, expanding placeholders recursively."""
    query_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = (query_path if query_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_query_sql(match[1])})", template
    )
