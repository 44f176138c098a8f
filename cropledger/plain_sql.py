"""Reference implementations of the jobs in plain, unoptimised DuckDB SQL.

The statements are stored in ``sql/<job>.sql`` next to the jobs and read the archive's tables by name. The
test suite checks each job's output against its statement. A ``-- uses: a, b`` directive includes shared
definitions from ``jobs/sql/terms`` or other jobs' statements as CTEs.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_JOB_FOLDERS = (_PACKAGE / "jobs" / "sql", _PACKAGE / "streaming" / "sql")
_TERMS_FOLDER = _JOB_FOLDERS[0] / "terms"
_USES = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the direct and transitive dependencies of ``sql``, keyed by name in topological order."""
    dependencies: dict[str, str] = {}
    for name in ", ".join(_USES.findall(sql)).replace(",", " ").split():
        paths = (folder / f"{name}.sql" for folder in (_TERMS_FOLDER, *_JOB_FOLDERS))
        dependency_sql = next(path for path in paths if path.exists()).read_text()
        dependencies |= _resolve_dependencies(dependency_sql) | {
            name: _USES.sub("", dependency_sql)
        }
    return dependencies


def compose_statement(sql: str) -> str:
    """Return the statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    body = _USES.sub("", sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def load_job_statements() -> dict[str, str]:
    """Load the complete SQL statement of every job that has one, keyed by job name."""
    paths = [path for folder in _JOB_FOLDERS for path in sorted(folder.glob("*.sql"))]
    return {path.stem: compose_statement(path.read_text()) for path in paths}
