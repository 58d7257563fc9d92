"""Equivalent queries in plain DuckDB SQL, used to verify job results independently.

A job's query is stored in a file named after the job, in the adjacent ``sql`` folder. It expects the input
tables to be registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_job_sql(job: Callable) -> str | None:
    """Return the job's SQL query, or None if its result cannot be expressed in SQL."""
    sql_file = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def build_equivalent_sql(job: Callable) -> str | None:
    """Return the query for a job on the travel tables, including the CTEs it may reference."""
    query = load_job_sql(job)
    return query and with_silver_ctes(query)


def with_silver_ctes(query: str) -> str:
    """Wrap a query with the definitions of ``trips``, ``payments`` and the other shared CTEs."""
    ctes = (files("viatica.plans.silver") / "sql" / "silver_tables.sql").read_text(
        "utf-8"
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{query}\n)"
