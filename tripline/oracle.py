"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each file in `plans/sql/` is the SQL of the query of the same name, written
over the input tables registered as views under their table names. Shared
steps live in `plans/sql/parts/` and are spliced in where a file names them
as `{{part}}`. The tests run the SQL with DuckDB and compare with the jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"\{\{(\w+)\}\}")


def _folder():
    return resources.files("tripline.plans") / "sql"


def _part(name: str) -> str:
    return (_folder() / "parts" / f"{name}.sql").read_text().strip()


def expand(sql: str) -> str:
    return _PART.sub(lambda m: _part(m.group(1)), sql)


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in sorted(_folder().iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text())
    return out
