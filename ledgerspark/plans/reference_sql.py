"""Plain-SQL statements of what each query returns.

Each ``<query>.sql`` file beside this module restates one query as a single
SQL statement over the source tables (registered as views under their own
names).  They are written for DuckDB and serve as an independent check of the
Spark plans: the tests run both on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
