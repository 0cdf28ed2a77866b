"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "bookings passengers trains routes audit_log booking_changes passenger_changes "
    "stores_data employee_data sales_data new_employees new_employees1"
).split()


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(round(v, 6)), str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"), v)
    if isinstance(v, bool):
        return ("b", v, "")
    if isinstance(v, int):
        return ("n", float(v), str(decimal.Decimal(v)))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat(), "")
    if v is None:
        return ("", "", "")
    return ("s", str(v), "")


def _key(row):
    return tuple((x[0], str(x[1]), "" if x[0] == "f" else x[2]) for x in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not _same(x, y):
            return False, f"first difference: spark={x} duck={y}"
    return True, ""


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u[0] == "f" and v[0] == "f":
            if not math.isclose(u[2], v[2], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True


def check(df, root: str, sql: str) -> None:
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck(root, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    ok, why = same_rows(rows, expected)
    assert ok, why
