"""DuckDB statements of what the queries return, kept as `.sql` files beside their code.

Each statement reads the input tables as views named like them, for example `bronze_transactions`,
and states a query's result independently of Spark; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every statement in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str) -> str:
    return sql_files()[name].read_text()
