"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = (
    "tenants", "users", "device_sessions", "password_reset_tokens", "categories", "products", "customers",
    "discounts", "business_settings", "expenses", "transactions", "api_requests",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return v


def spark_rows(df):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(canon(r[c]) for c in cols))
    return cols, out


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        vals = []
        for x in r:
            if isinstance(x, dict) and set(x.keys()) == {"key", "value"}:
                x = dict(zip(x["key"], x["value"]))
            vals.append(canon(x))
        out.append(tuple(vals))
    return cols, out


def assert_same(df, base, sql, json_cols=()):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(duck(base), sql)
    assert scols == dcols, (scols, dcols)
    if json_cols:
        idx = [scols.index(c) for c in json_cols]
        def fix(rows):
            res = []
            for r in rows:
                r = list(r)
                for i in idx:
                    r[i] = None if r[i] is None else json.dumps(json.loads(r[i]), sort_keys=True)
                res.append(tuple(r))
            return res
        srows, drows = fix(srows), fix(drows)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    srows.sort(key=key)
    drows.sort(key=key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
    return len(srows)
