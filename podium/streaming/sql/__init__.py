"""Reference SQL for the message queries, for DuckDB over the stored topic logs.

Same conventions as ``podium.plans.sql``: one statement per file, other queries of this
folder inlined as common table expressions by ``reference_sql``.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from podium.config import DEFAULT_AS_OF
from podium.plans.sql import available as _available
from podium.plans.sql import reference_sql as _reference_sql

HERE = Path(__file__).parent


def available() -> list[str]:
    return _available(HERE)


def reference_sql(name: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    return _reference_sql(name, as_of, HERE)
