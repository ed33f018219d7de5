"""DuckDB reference queries that the tests compare job results against. They are not designed to scale.

A ``{{name}}`` placeholder expands to the subquery in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query(name: str) -> str:
    """Load a job's reference query and expand its placeholders. It expects views named after the input tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_query(f'shared/{match[1]}')})",
        template,
    )
