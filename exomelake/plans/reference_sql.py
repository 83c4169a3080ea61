"""Reference SQL for some queries, as independent statements of their results.

Each ``sql/<query>.sql`` file states in standard SQL (DuckDB dialect) what the
query of the same name returns, over views named after the cohort tables.
The tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out
