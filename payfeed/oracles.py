"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state,
over views named after the extracts, with each job's default parameters.
The files sit beside the plan modules in `payfeed/plans/sql/`, one per job,
named for what they compute."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = _load()
