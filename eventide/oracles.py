"""Reference SQL for queries whose result SQL can state exactly.

Each statement runs in DuckDB over the same Parquet tables, registered as
views under their table names; the tests compare it with the Spark job.
The statements live beside the jobs as ``.sql`` files in ``eventide/plans``,
named after the query they check.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


ORACLE_SQL = _load()
