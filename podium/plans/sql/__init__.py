"""Reference SQL for the batch queries, written for DuckDB over the raw tables.

Each ``<name>.sql`` file states in plain SQL what one query returns. A file may read
other queries by name; ``reference_sql`` inlines them as common table expressions, so
the result runs directly over views named like the stored tables. The tests run these
statements in DuckDB and compare their rows with the Spark jobs.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

from podium.config import DEFAULT_AS_OF

_HERE = Path(__file__).parent


def available(folder: Path = _HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql"))


def _body(name: str, folder: Path) -> str:
    return (folder / f"{name}.sql").read_text()


def _references(sql: str, names: list[str]) -> list[str]:
    found = []
    for n in names:
        if re.search(rf"\b(FROM|JOIN)\s+{re.escape(n)}\b", sql):
            found.append(n)
    return found


def reference_sql(name: str, as_of: datetime = DEFAULT_AS_OF, folder: Path = _HERE) -> str:
    """The full statement for ``name``, with the queries it reads inlined as CTEs."""
    names = available(folder)
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle through {n}")
        for dep in _references(_body(n, folder), [m for m in names if m != n]):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    body = _body(name, folder).strip().rstrip(";")
    if deps:
        ctes = ",\n".join(f"{d} AS (\n{_body(d, folder).strip().rstrip(';')}\n)" for d in deps)
        if body.lstrip().upper().startswith("WITH") or "\nWITH " in body[:200]:
            body = re.sub(r"^\s*(--[^\n]*\n)*\s*WITH\s", "", body, count=1)
            sql = f"WITH {ctes},\n{body}"
        else:
            sql = f"WITH {ctes}\n{body}"
    else:
        sql = body
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S") + "+00"
    return sql.replace("{as_of}", stamp)
