"""DuckDB statements that state what a job returns, for cross-checking the
Spark plans on the same tables (registered as views under their names).

Each statement is a ``<job name>.sql`` file beside the module holding the
job's code.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql")}


def sql_for(name: str) -> str | None:
    path = _index().get(name)
    return path.read_text() if path else None


def names() -> list[str]:
    return sorted(_index())
