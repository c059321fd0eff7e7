"""SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file computes the job's result directly over the raw
tables, registered as views named ``impressions``, ``impressions_test`` and
``score_runs``. The test suite compares every job that has such a file with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    """Names of jobs with an SQL statement of their result."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
