"""Helpers for the reference SQL kept beside each job as an independent check.

The reference statements are plain SQL over the raw tables, written
without the library's operators, so that tests can run them in another
engine and compare results with the Spark jobs.
"""

from __future__ import annotations


def with_views(views: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``; later views may use earlier ones."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
