"""Reference implementations of the exact queries, in plain DuckDB SQL over the same tables.

The definitions favour clarity over speed and share no code with the Spark jobs; the tests compare the two.
A file may declare dependencies with a `-- uses: a, b` line and select from them as CTEs. Files in `steps/`
define intermediate results rather than queries.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_definitions(name: str, definitions: dict[str, str]) -> dict[str, str]:
    """Add the SQL for `name` and its transitive dependencies to `definitions`, in topological order."""
    if name not in definitions:
        sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _collect_definitions(dependency, definitions)
        definitions[name] = sql
    return definitions


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_definitions(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))
