"""DuckDB reference SQL for the operators, one file per query.

Each file states, over views named like the tables, what its query must
return. The tests run them and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
