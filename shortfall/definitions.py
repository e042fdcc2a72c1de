"""Reference SQL defining the expected output of the jobs, written for clarity rather than scale.

The statements are stored in the ``sql`` directories next to the jobs, use the DuckDB dialect, and expect
each input table to be registered as a view of the same name. Tests validate job output against them.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [files("shortfall.plans") / "sql", files("shortfall.streaming") / "sql"]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
        if path.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_statements()[cte_name]
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if has_sql(source) and source not in ctes:
                add_cte(source)
        ctes[cte_name] = statement

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement}\n)"
        for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
