"""Reference SQL for validating job results against DuckDB.

Each ``.sql`` file is stored next to the job it describes. A directive such as
``-- uses: dim_users, loaded_tags as tags`` includes other files as CTEs, optionally under an
alias. The alias is also visible to the files included after it.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _collect_dependencies(name: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for item in line.split(", "):
            source, _, alias = item.partition(" as ")
            _collect_dependencies(source, dependencies)
            dependencies.setdefault(alias or source, _load_statements()[source])


def has_equivalent_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Approximate jobs and most models do not."""
    return name in _load_statements()


def equivalent_sql(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the source tables."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(name, dependencies)
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(f"{alias} AS (\n{body})" for alias, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"
