"""Exact comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = (
    "sale_arrivals", "sale_messages", "csv_drops", "locations", "location_changes", "target_changes",
    "target_responses", "seller_roster", "city_totals", "seller_totals",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_tol: float = 0.0):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if float_tol:
            return ("f", round(v / float_tol))
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, float_tol) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("o", v)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(r))
    ts_idx = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    fixed = []
    for r in out:
        r = list(r)
        for i in ts_idx:
            if r[i] is not None:
                r[i] = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r[i])
        fixed.append(tuple(r))
    return fixed


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def assert_same_rows(df: DataFrame, con, sql: str, ordered: bool = False, float_tol: float = 0.0):
    names, expected = duck_rows(con, sql)
    assert [n for n in names] == df.columns, (names, df.columns)
    got = spark_rows(df)
    g = [tuple(_norm(v, float_tol) for v in r) for r in got]
    e = [tuple(_norm(v, float_tol) for v in r) for r in expected]
    if not ordered:
        g.sort(key=repr)
        e.sort(key=repr)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
