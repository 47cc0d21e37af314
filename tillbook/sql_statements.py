"""Reference SQL for the queries, in DuckDB's dialect.

Each statement is named after its query, is stored in an adjacent ``sql`` directory, and uses the default parameters.
The statements document the expected results and serve as an independent test oracle. A first line such as
``-- uses: order_lines`` declares dependencies on other statements, which are inlined as CTEs. Division returns a
double in DuckDB, so quotients are cast to decimal before rounding.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return list(_SQL_FILES)


def statement(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{statement(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
