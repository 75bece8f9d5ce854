"""Expected query results, defined independently as DuckDB SQL in the ``sql`` directory.

Each file is named after the result it computes. Its first line may list dependencies after ``-- uses:``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tillroll.queries") / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    header_match = re.match(r"-- uses: (.*)", sql)
    sql_by_name = {}
    for dependency in header_match[1].split(", ") if header_match else ():
        sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}
