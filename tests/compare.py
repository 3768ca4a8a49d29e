"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["entities", "entity_relationships", "time_series_data", "landing_files",
          "landing_records", "query_requests", "documents"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str):
    got = rows(df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows(res.fetchall())
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want, (set(got) - set(want), set(want) - set(got))
