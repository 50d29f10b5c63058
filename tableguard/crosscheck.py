"""Reference SQL queries for cross-checking job results with DuckDB.

A job's query is stored in ``sql/<job>.sql`` next to its code and reads the input tables as views
of the same name. A header such as ``-- uses: judged_incident`` declares dependencies on other
queries, which are also referenced by name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query. Approximate and model-based jobs have none."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    *deps, _ = _resolve_dependencies(name)
    if not deps:
        return _load_statements()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_load_statements()[dep]})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
