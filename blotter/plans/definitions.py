"""Reference SQL definitions of the jobs' results.

A ``.sql`` file next to a job defines its expected output in DuckDB SQL, without optimizing for
scale. The tests compare each job with its definition. A file declares dependencies on other
definitions in a line that starts with ``-- needs:``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``<name>.sql``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_texts())


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parents[1].rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
