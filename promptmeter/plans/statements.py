"""Reference implementations of the jobs in plain, unoptimized DuckDB SQL. Tests compare job output against them."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in sorted(_HERE.glob("*/*.sql"))}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` and expand each `{{job}}` placeholder into that job's SQL."""
    return f"WITH\n{(_HERE / 'terms.sql').read_text('utf-8')}SELECT * FROM {_expand_subquery(query)}"


def load_statements() -> dict[str, str]:
    """Return the full SQL statement for every job that has one, keyed by job name."""
    return {
        name: with_shared_ctes(path.read_text("utf-8"))
        for name, path in _SQL_FILES.items()
    }


def _expand_subquery(query: str) -> str:
    return (
        "(\n"
        + re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: _expand_subquery(_SQL_FILES[match[1]].read_text("utf-8")),
            query,
        )
        + "\n)"
    )
