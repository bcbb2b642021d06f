"""DuckDB reference SQL for jobs whose result SQL can state exactly.

Each ``.sql`` file in ``sql/`` is named after the job it checks and reads the
tables as views named after them. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
