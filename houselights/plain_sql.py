"""Reference implementations of the jobs in DuckDB SQL.

The queries join before aggregating and are not optimized for scale, so the tests can use them as an
independent check of the Spark plans.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("houselights.plans", "houselights.streaming")


def get_job_sql(job: str) -> str:
    """Return a job's reference query, which reads views named after the stored tables and feeds."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{job}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"No SQL states the result of {job}")
