"""Reference DuckDB queries that the tests use to verify job results.

Each job's query is stored next to its module in a ``.sql`` file named after the job. If the first line is
``-- uses: a, b``, the common table expressions in ``shared/a.sql`` and ``shared/b.sql`` are prepended.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def get_job_sql(job: Callable[..., object]) -> str | None:
    """Return the job's reference query, or None if it has none (approximate or timing-dependent jobs)."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    query = sql_file.read_text(encoding="utf-8")
    if not query.startswith(_USES_PREFIX):
        return query
    first_line, _, body = query.partition("\n")
    cte_files = [
        files(__package__) / "shared" / f"{name.strip()}.sql"
        for name in first_line[len(_USES_PREFIX) :].split(",")
    ]
    ctes = ",\n".join(
        cte_file.read_text(encoding="utf-8").strip() for cte_file in cte_files
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{body})"
