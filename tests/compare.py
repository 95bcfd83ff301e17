"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "item"):
        return canonical(v.item())
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def duck(tables_dir: str, sql: str, names) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, sql_cols, sql_rows, tol=1e-6, columns=None):
    cols = columns or spark_df.columns
    rows = spark_df.select(*cols).collect()
    got = sorted([tuple(canonical(r[c]) for c in cols) for r in rows], key=sort_key)
    idx = [sql_cols.index(c) for c in cols]
    want = sorted([tuple(canonical(r[i]) for i in idx) for r in sql_rows], key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(same(x, y, tol) for x, y in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
