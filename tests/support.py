"""Helpers shared by the tests: a local session, DuckDB views and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("sites", "pv_readings", "solar_forecasts", "monthly_temps", "holidays")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records, places: int = 6) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)


def spark_rows(df, places: int = 6) -> list:
    return rows_of(df.collect(), places)


def duck_rows(con, sql: str, places: int = 6) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall(), places)


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only left {sorted(sa - sb, key=repr)[:limit]} only right {sorted(sb - sa, key=repr)[:limit]}"


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    """Spark rows equal DuckDB rows with doubles rounded to 6 places, or to 5 places when a sum
    in another order lands on the other side of a rounding boundary."""
    got = spark_rows(df)
    cols, want = duck_rows(con, sql)
    if df.columns != cols:
        return False, f"columns {df.columns} != {cols}"
    if got == want:
        return True, ""
    ok = spark_rows(df, 5) == duck_rows(con, sql, 5)[1]
    return ok, diff(got, want)
