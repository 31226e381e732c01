"""Reference DuckDB queries that define each job's expected output, used as documentation and as test oracles.

The queries live in the ``sql`` directories next to the jobs. A ``-- uses: a, b`` line declares dependencies
on other queries, which are made available as CTEs.
"""

import re
from importlib import resources

from lookalike import plans, streaming

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in (plans, streaming)
    for file in (resources.files(package) / "sql").iterdir()
}


def prepend_dependencies(query: str) -> str:
    """Return the query with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes.setdefault(name, dependency_sql)

    collect_dependencies(query)
    clauses = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in {**ctes, "answer": query}.items()
    )
    return f"WITH {clauses}\nSELECT * FROM answer"


def load_sql_definitions() -> dict[str, str]:
    """Return the fully resolved reference query for each job that has one, keyed by job name."""
    job_names = [
        name for name in (*plans.__all__, *streaming.__all__) if name in _SQL_FILES
    ]
    return {
        name: prepend_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
        for name in job_names
    }
