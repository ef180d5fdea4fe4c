"""Compare a Spark result with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLE_NAMES = ("stations", "inventory", "feed_lines", "hourly_national", "hourly_isd", "hourly_synop",
               "hourly_metar", "hourly_model", "daily_national", "daily_ghcn", "monthly_global", "normals_global")


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        p = Path(root) / f"{name}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _key(row, idx):
    return tuple("" if row[i] is None else str(_norm(row[i])) for i in idx)


def diff_rows(spark_df, sql: str, root: str, keys: list[str], tol: float = 1e-9, limit: int = 10) -> list[str]:
    """Differences between the Spark result and the SQL result, matched by key (empty when equal)."""
    cols, expected = duckdb_rows(sql, root)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = [tuple(r) for r in spark_df.collect()]
    idx = [cols.index(k) for k in keys]
    e_map, g_map = {}, {}
    for r in expected:
        e_map.setdefault(_key(r, idx), []).append(r)
    for r in got:
        g_map.setdefault(_key(r, idx), []).append(r)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(expected)}")
    for k in sorted(set(e_map) | set(g_map)):
        e, g = e_map.get(k), g_map.get(k)
        if e is None or g is None:
            problems.append(f"key {k} only in {'spark' if e is None else 'sql'}")
        elif len(e) != len(g):
            problems.append(f"key {k}: {len(g)} spark rows vs {len(e)} sql rows")
        else:
            for re_, rg in zip(e, g):
                for c, a, b in zip(cols, rg, re_):
                    if not _same(a, b, tol):
                        problems.append(f"key {k} column {c}: spark {a!r} vs sql {b!r}")
        if len(problems) >= limit:
            break
    return problems
