"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the registry tables as
views of the same names. The test suite runs them next to the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
