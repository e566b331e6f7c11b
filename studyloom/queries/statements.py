"""Reference SQL for the queries (DuckDB dialect), used for independent double programming.

``sql/<query>.sql`` defines a query's expected result and is not tuned for performance. It runs
against views named after the input tables. A ``-- uses:`` line lists the CTEs in ``sql/shared``
that it depends on.
"""

import re
from importlib.resources import files
from textwrap import indent

_SQL_DIR = files("studyloom.queries") / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )


def build_sql_statement(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = _SQL_DIR.joinpath(path).read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for name in dependencies.split(", "):
                if name not in ctes:
                    ctes[name] = load_sql(f"shared/{name}.sql")
        return sql

    ctes["answer"] = load_sql(f"{query_name}.sql")
    clauses = (f"{name} AS (\n{indent(sql, '  ')})" for name, sql in ctes.items())
    return "WITH " + ",\n".join(clauses) + "\nSELECT * FROM answer"
