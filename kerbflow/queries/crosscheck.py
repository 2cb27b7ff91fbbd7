"""Reference implementations of the queries in plain DuckDB SQL over the extracts.

The statements in ``sql/`` favour clarity over speed: they use trip-level data, plain range joins,
and integer and decimal arithmetic. They therefore share none of the optimisations in the Spark
code that the tests compare them against. A statement can select from another by using its
file name.
"""

import re
from importlib.resources import files

_STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text("utf-8")
    for file in (files(__package__) / "sql").iterdir()
}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _STATEMENTS


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _STATEMENTS[cte_name]):
            if has_sql(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_STATEMENTS[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
