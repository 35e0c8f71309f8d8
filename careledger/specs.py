"""Reference SQL queries, in DuckDB's dialect, that specify each job's expected output.

Each ``NAME.sql`` is stored next to the job it describes. The jobs never run this SQL: the tests run
it against the same tables and compare the results. A ``${other}`` placeholder expands to the query
in ``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of each SQL spec, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_spec_sql(name: str) -> str:
    """Return the SQL for the named spec, with its includes expanded recursively."""
    sql = spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_spec_sql(match[1])})", sql)
