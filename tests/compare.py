"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED = ("visit_log", "visitor_params", "account_docs", "payment_docs", "ad_spend",
          "keyword_spend", "ad_snapshots", "ad_checks", "image_docs", "channel_rules", "run_log",
          "quality_history")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, "%.6g" % v) if isinstance(v, float) else (1, str(v))
                 for v in row)


def assert_same_rows(spark_rows, duck_rows, rel_tol=1e-9, abs_tol=1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=rel_tol, abs_tol=abs_tol), (i, j, x, y)
            else:
                assert u == w, f"row {i} column {j}: {x} != {y}"
