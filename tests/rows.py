"""Normalise result rows from Spark and DuckDB so they compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return f"{v:.6f}"
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def normalise(rows) -> list:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list, list[str]]:
    import duckdb
    from pathlib import Path
    con = duckdb.connect()
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return cur.fetchall(), names
