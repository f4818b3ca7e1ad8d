"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named for what it computes and may select from the input tables or from other files by name.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def build_standalone_sql(name: str) -> str:
    """Build a single statement over the input tables from the named file, inlining its dependencies as CTEs."""
    statement_names = set(list_statement_names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in statement_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
