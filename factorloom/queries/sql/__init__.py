"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query with its SQL statement. Statements can be composed in three ways:

- ``-- uses: a, b`` makes the results of ``a.sql`` and ``b.sql`` available as CTEs of those names.
- ``-- with: a = b`` substitutes ``b.sql`` for ``a.sql`` in all of this statement's dependencies.
- ``@name`` inlines ``name.sql``, which reads a table defined by the including statement.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared fragments."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement that reads views named after the landing tables."""
    return prepend_ctes(_read_sql_text(name))


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    overrides = dict(pair.split(" = ") for pair in _parse_header(sql, "with"))
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for name in _parse_header(statement, "uses"):
            if name not in ctes:
                body = _read_sql_text(overrides.get(name, name))
                add_dependencies(body)
                ctes[name] = body

    add_dependencies(sql)
    ctes["answer"] = sql
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM answer"


def _read_sql_text(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda match: f"(\n{_read_sql_text(match[1])})", sql)


def _parse_header(sql: str, directive: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]
