"""DuckDB reference SQL for the queries, using plain range joins instead of panes and state.

The statements serve as a specification and as an independent check. Each expects the feed's tables to be
registered as views of the same name, and may use the CTEs in ``shared_steps.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_plain_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a built-in query, or None if it has no exact expected result."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` references, directly or transitively."""
    ctes = (
        Path(__file__)
        .with_name("shared_steps.sql")
        .read_text(encoding="utf-8")
        .strip()
        .split("\n\n")
    )
    required_ctes: list[str] = []
    for cte in reversed(ctes):
        name = re.search(r"^\w+", cte, re.MULTILINE)[0]
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *required_ctes)):
            required_ctes.insert(0, cte)
    return (
        "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
