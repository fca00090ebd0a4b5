"""Reference SQL queries that the tests run on DuckDB to verify job outputs.

They are stored next to the jobs as ``sql/<result>.sql`` and favour clear correctness over performance. They reference
input tables by name. A query declares dependencies on other results with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("shelfcast.plans", "shelfcast.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_sources())


def sql_definition(query_name: str) -> str:
    """Build a self-contained query for ``query_name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_sources()[name]})"
        for name in _resolve_dependencies(query_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _resolve_dependencies(query_name: str) -> list[str]:
    direct_deps = [
        name
        for line in _USES_PATTERN.findall(_load_sql_sources()[query_name])
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for name in direct_deps for dep in _resolve_dependencies(name)),
                query_name,
            ]
        )
    )


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
