"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("payments", "vendor_accounts")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if isinstance(v, (str, dt.datetime)) else v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None):
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = columns or spark_df.columns
    assert [c for c in got_cols] == cols, (got_cols, cols)
    quoted = ["`" + c.replace("`", "``") + "`" for c in got_cols]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*quoted).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for i, (x, y) in enumerate(zip(g, e)):
            assert _close(x, y), (cols[i], g, e)
