"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = (
    "athlete_bio", "athlete_event_results", "athlete_dim", "athlete_roster", "athlete_events",
    "medal_messages", "profile_messages", "outcome_messages", "ceremony_messages", "metric_messages",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(table: pa.Table) -> list[tuple]:
    cols = []
    for field, col in zip(table.schema, table.columns):
        t = field.type
        if pa.types.is_timestamp(t):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        elif pa.types.is_date(t):
            col = pc.cast(col, pa.string())
        cols.append(col.to_pylist())
    rows = []
    for values in zip(*cols):
        row = []
        for v in values:
            if isinstance(v, Decimal):
                v = float(v)
            row.append(v)
        rows.append(tuple(row))
    return rows


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, _normalize(table)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, _normalize(table)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    for s, d in zip(s_rows, d_rows):
        assert all(_same(x, y, rel) for x, y in zip(s, d)), (s, d)
