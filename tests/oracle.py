"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("feed", "topic_records", "store_cells", "snapshot_messages", "keyword_lists")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert the DataFrame and the statement give the same columns and rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows; spark only {only_s}; sql only {only_d}")
    return len(a)
