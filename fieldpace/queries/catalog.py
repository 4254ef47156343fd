"""Look up queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from fieldpace.queries import (
    builds,
    files,
    labels,
    learned,
    ledgers,
    listings,
    published,
    records,
    seasons,
    series,
    sheets,
    streams,
)

_QUERY_MODULES = (
    builds,
    files,
    sheets,
    labels,
    listings,
    ledgers,
    records,
    published,
    series,
    seasons,
    learned,
    streams,
)
_INCLUDE_PATTERN = re.compile(r"(?<=\s)\{([a-z_]+)\}")


def all_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    entries = (
        entry
        for module in _QUERY_MODULES
        for entry in resources.files(module).iterdir()
    )
    sql_files = (entry for entry in entries if entry.name.endswith(".sql"))
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_statements()


def sql(name: str) -> str:
    """Render `<name>.sql` as one DuckDB statement, resolving each `{other}` placeholder to a CTE for `other.sql`."""
    ctes: dict[str, str] = {}

    def register_cte(query_name: str) -> str:
        if query_name not in ctes:
            ctes[query_name] = _INCLUDE_PATTERN.sub(
                lambda match: register_cte(match[1]), _load_sql_statements()[query_name]
            )
        return f"{query_name}_result"

    final_cte = register_cte(name)
    definitions = ",\n".join(
        f"{query_name}_result AS (\n{body})" for query_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"
