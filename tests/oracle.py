"""Compare a Spark result with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("reading_records", "alert_records", "station_events", "consumer_offsets")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when the rows match as multisets (floats within 1e-9), else a message."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} sql {dcols}"
    want = [tuple(_norm(v) for v in row) for row in drows]
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} sql {len(want)}"
    key = lambda row: tuple((x[0], str(x[1]) if len(x) > 1 and x[0] != "f" else (
        round(x[1], 6) if len(x) > 1 else 0)) for x in row)
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return f"first difference: spark {g} sql {w}"
    return None
