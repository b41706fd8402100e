"""Reference SQL for the reports, written independently for DuckDB over the same tables.

Each ``sql/<name>.sql`` file states what one report returns in plain SQL, with
exact integer rounding. The test suite runs it against the same Parquet tables
and compares the rows with the Spark report.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for report ``name``."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
