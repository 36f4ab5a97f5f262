"""Reference SQL queries (DuckDB dialect) used to verify the results of the Spark plans.

Each file in ``sql`` holds one query that references the input tables and other queries by
name. They run on a single machine and favour clarity over performance.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statements() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Return the SQL for ``name``, with its transitive dependencies included as CTEs."""
    statement_names, ctes = set(list_statements()), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in statement_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
