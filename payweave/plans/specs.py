"""Reference SQL queries that specify each job's expected output.

A job whose result can be specified exactly has a DuckDB query of the same name next to its module.
The queries favour readability over performance, and the tests compare each job against its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def load_spec_sql(job: Callable) -> str | None:
    """Return the job's reference query prefixed with the shared views, or ``None`` if absent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    views, query = (
        file.read_text(encoding="utf-8") for file in (_SHARED_VIEWS_PATH, path)
    )
    return f"{views}SELECT * FROM (\n{query})"
