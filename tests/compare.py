"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("imu_readings", "behavior_labels", "field_readings", "class_names")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return ("v", v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is None:
        return ("n", None)
    return ("v", v)


def _sort_key(row):
    out = []
    for tag, v in row:
        if tag == "f":
            out.append((1, round(v, 6) if not math.isnan(v) else 0.0, ""))
        elif tag == "n":
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, repr(v)))
    return out


def _close(a, b, tol):
    ta, va = a
    tb, vb = b
    if ta == "n" or tb == "n":
        return ta == tb
    if ta == "f" or tb == "f":
        x, y = float(va), float(vb)
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if ta == "l":
        return tb == "l" and len(va) == len(vb) and all(_close(p, q, tol) for p, q in zip(va, vb))
    return va == vb


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_sort_key)
    for i, (rg, re_) in enumerate(zip(g, e)):
        for j, (a, b) in enumerate(zip(rg, re_)):
            assert _close(a, b, tol), f"row {i} column {cols[j]}: {a} != {b}\n{rg}\n{re_}"
    return len(got)
