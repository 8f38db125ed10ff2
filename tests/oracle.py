"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = ["invoice_lines", "landing_files", "load_batches", "stores", "products"]
NULL = ("~null",)
NAN = ("~nan",)


def reference_sql(name: str) -> str:
    return resources.files("rowgate.jobs").joinpath(f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return NULL
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return NAN if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df, columns) -> list:
    return bag([tuple(r[c] for c in columns) for r in df.collect()])


def assert_same(spark_df, tables_dir: str, name: str, sql: str | None = None):
    cols, rows = duckdb_rows(tables_dir, sql or reference_sql(name))
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = spark_rows(spark_df, cols)
    want = bag(rows)
    assert len(got) == len(want), (name, len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:3]
        raise AssertionError(f"{name}: first differences {diff}")
