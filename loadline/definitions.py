"""Reference SQL definitions of the job results.

Each package stores its queries in ``sql/<name>.sql``, in the DuckDB dialect. They favor clarity
over scalability, and the tests validate the jobs against them. A query references input tables by
name and declares its dependencies on other queries in a ``-- uses:`` comment.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    """Return ``name`` and its transitive dependencies, deduplicated and in topological order."""
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE
    )
    deps = [
        dep
        for line in uses_lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return tuple(dict.fromkeys([*deps, name]))
