"""Independent DuckDB reference queries for validating job results on small datasets.

Each query is a `.sql` file next to its job, named after what it computes, and reads the exported
tables by name. Queries declare dependencies on other queries in a header line:

    -- uses: silver_transactions, dim_customer

A second header, `-- with: payment_rows = all_payment_rows`, overrides a dependency, so upstream
queries read the replacement instead of the query they normally use.
"""

import re
from functools import cache
from pathlib import Path


def has_reference_query(name: str) -> bool:
    """Return whether a reference query exists. SQL cannot express estimates, models or timings."""
    return name in _load_sql_files()


def build_reference_query(name: str) -> str:
    """Build the named query with all of its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    overrides = dict(entry.split(" = ") for entry in _parse_header(name, "with"))

    def add_cte(cte_name: str) -> None:
        source = overrides.get(cte_name, cte_name)
        if cte_name != name and _parse_header(source, "with"):
            ctes[cte_name] = build_reference_query(source)
            return
        for dependency in _parse_header(source, "uses"):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _load_sql_files()[source]

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _parse_header(name: str, directive: str) -> list[str]:
    lines = re.findall(
        rf"^-- {directive}: (.+)$", _load_sql_files()[name], re.MULTILINE
    )
    return [entry for line in lines for entry in line.split(", ")]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
