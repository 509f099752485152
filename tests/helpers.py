"""Shared helpers: small point tables and comparison with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from courtline.schemas import RAW_POINTS

EXAMPLE = {
    "set1": "0", "set2": "0", "gm1": "0", "gm2": "0", "pts": "0-0", "game_no": "1",
    "tb_set": True, "notes": None,
}
LOADED = dt.datetime(2024, 1, 8, 12, 0, 0)


def point_rows(match_id, pts, source_file="f1.csv", loaded_at=LOADED):
    """Raw point rows from (pt, server, first, second, winner) tuples."""
    out = []
    for pt, svr, first, second, winner in pts:
        r = dict(EXAMPLE, match_id=match_id, pt=pt, server=svr, first_serve=first,
                 second_serve=second, point_winner=winner, source_file=source_file, loaded_at=loaded_at)
        out.append(tuple(r[f.name] for f in RAW_POINTS.fields))
    return out


def points_df(spark, rows):
    return spark.createDataFrame(rows, RAW_POINTS)


# One charted match: ten points; side 1 serves 1-7, side 2 serves 8-10.
ONE_MATCH_ID = "20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim"
ONE_MATCH = [
    ("1", "1", "4*", None, "1"),
    ("2", "1", "c5n", "4f2*", "2"),
    ("3", "1", "6w", "4+d", "2"),
    ("4", "1", "4#", None, "1"),
    ("5", "1", "6d", "5*", "1"),
    ("6", "1", "5f1n@", None, "1"),
    ("7", "1", "6*", None, "1"),
    ("8", "2", "4b2w@", None, "2"),
    ("9", "2", "6*", None, "2"),
    ("10", "2", "5f3*", None, "1"),
]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{base}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v if v is None or isinstance(v, (int, str, bool)) else str(v)


def _sort_key(r):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in r))


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, bad[:3]
