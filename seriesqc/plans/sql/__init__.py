"""Reference SQL of the jobs, one file per job, for checking results with another engine.

Each file states a job's result in plain SQL over the stored tables, written
independently of the Spark code (gaps with a dense calendar, rounding with
integer arithmetic).  The statements use DuckDB syntax and read the tables as
views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has a reference statement."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
