"""Plain-SQL statements of what some jobs return, used to test the Spark jobs against DuckDB.

Each ``<job>.sql`` file sits beside the job's code and reads the source tables by name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Map of job name to its SQL statement, from every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
