"""SQL statements that state, independently of the Spark code, what a job returns.

Each ``<name>.sql`` file sits in the package folder of the code that computes
``<name>``. The statements run in DuckDB over the same Parquet tables,
registered as views under their table names, with the jobs' default
parameters. The test suite compares every job that has one with its result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    """Every SQL statement file of the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_statement(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    path = sql_files().get(name)
    return path.read_text() if path else None
