"""Reference SQL for queries whose result SQL states exactly, used by the tests.

Each query's SQL lives in ``sql/<query>.sql`` beside this module; it runs on
DuckDB over the same tables registered as views under their names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for f in sorted(os.listdir(SQL_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out


ORACLES = _load()
