"""Reference DuckDB queries that define the result of each exact job, without optimizing for scale.

A job's reference query is ``sql/<job>.sql`` next to its code. It reads the tables of a data directory
by name, in a session whose time zone is UTC. A ``-- uses: a, b`` line includes shared CTEs from
``sources/sql``. The tests compare each job's output with its reference query.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_DIR = _PACKAGE_DIR / "sources" / "sql"


def load_job_queries() -> dict[str, str]:
    """Return a mapping from job name to a self-contained SQL query."""
    paths = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path.parent != _SHARED_CTE_DIR
    )
    return {path.stem: prepend_shared_ctes(path.read_text()) for path in paths}


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_cte_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_cte_dependencies(sql: str) -> dict[str, str]:
    """Return the direct and transitive shared CTE dependencies of ``sql`` in topological order."""
    ctes: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            body = (_SHARED_CTE_DIR / f"{name}.sql").read_text()
            ctes |= _resolve_cte_dependencies(body) | {name: body}
    return ctes
