"""Reference SQL definitions for jobs with exact, deterministic results.

A job's definition is the ``<job>.sql`` file next to its module. It specifies the expected output
in DuckDB SQL, without regard for scalability, and the tests validate the job against it.
``terms.sql`` contains the CTEs shared by all definitions, such as events, pairs and showings.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_definition_sql(job: Callable) -> str | None:
    """Return the reference query for ``job`` over the input tables, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Wrap a query so that it can reference the shared CTEs in ``terms.sql``."""
    shared_ctes = (files("sightline") / "terms.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
