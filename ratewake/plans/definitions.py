"""Reference SQL queries for validating the Spark jobs against a second engine.

Each ``<name>.sql`` file is stored next to the code that computes ``name``. Queries are written for
DuckDB and read views named after the input tables. A ``-- uses: a, b`` header on the first line
includes those definitions as CTEs, and ``${name}`` inlines the contents of another file.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_sql_definition(name: str) -> str:
    """Return the fully resolved SQL statement for the result ``name``."""
    return resolve_sql_dependencies(_read_sql_file(name))


def resolve_sql_dependencies(sql: str) -> str:
    """Build a self-contained query by adding dependencies as CTEs and expanding placeholders."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        header = _USES_PATTERN.match(statement)
        for name in header[1].split(", ") if header else []:
            if name not in dependencies:
                body = _read_sql_file(name)
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": sql}.items()
    ]
    statement = "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
    while _PLACEHOLDER_PATTERN.search(statement):
        statement = _PLACEHOLDER_PATTERN.sub(
            lambda match: _read_sql_file(match[1]), statement
        )
    return statement


def _read_sql_file(name: str) -> str:
    [path] = Path(__file__).parents[1].rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
