"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tiermart.plans.reference_sql import reference_sql
from tiermart.sources import FEED_NAMES


def duckdb_rows(source_dir: str, name: str, as_of: dt.date) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in FEED_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cur = con.execute(reference_sql(name, as_of))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False) -> bool:
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif va != vb:
                return False
    return True
