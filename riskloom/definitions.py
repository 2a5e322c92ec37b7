"""Reference implementations of the Spark jobs in DuckDB SQL.

Each ``.sql`` file sits next to the job it describes. The queries serve as documentation and validate the
Spark jobs on small, non-empty tables. A query can select from the input tables, from
``finite_<table>``, and from the dependencies listed in its ``-- uses:`` line. It can also call the
``decile_edges(<sorted list>)`` macro.
"""

from __future__ import annotations

import re
from pathlib import Path

# Replace NaN and infinite values in an input table with null.
FINITE_TABLE_SQL = """SELECT CASE
    WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR isfinite(try_cast(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*)
END FROM {table}"""

# Distinct decile edges of a sorted list. Indices use integer arithmetic because rounding error in
# quantile_cont can shift an edge that falls exactly on a value, pushing that value into the next bin.
DECILE_EDGES_SQL = """list_sort(list_distinct([
    {values}[1 + tenths // 10] + ({values}[1 + (tenths + 9) // 10] - {values}[1 + tenths // 10]) * (tenths % 10) / 10
    FOR tenths IN [step * (len({values}) - 1) FOR step IN range(11)]
]))"""


def get_sql_definition(name: str) -> str:
    """Return the named definition as a single query over the input tables, with dependencies inlined as CTEs."""
    sql_files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in re.findall(r"\bfinite_(\w+)", sql):
            ctes[f"finite_{table}"] = FINITE_TABLE_SQL.format(table=table)
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"decile_edges\((\w+)\)",
            lambda match: DECILE_EDGES_SQL.format(values=match[1]),
            sql,
        )

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql.strip()}\n)"
        for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
