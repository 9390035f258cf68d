"""Reference queries in DuckDB SQL for cross-checking the results of the Spark jobs.

Each package stores its reference queries in its ``sql`` folder, one file per query. A query
refers to the raw extracts and to other queries by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return a mapping of query names to SQL file paths."""
    roots = (_PACKAGE_DIR, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build a query with its dependencies as CTEs. Only the raw extracts must exist as views."""
    sql_files = find_sql_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
