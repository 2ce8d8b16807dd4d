"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ["behavior_feed", "access_log_lines", "login_events", "order_events", "access_log_feed", "login_feed", "order_feed"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.hex(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    exprs = []
    for name, dtype in zip(rel.columns, rel.types):
        t = str(dtype).upper()
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{name}") AS "{name}"')
        elif t == "DATE":
            exprs.append(f'CAST("{name}" - DATE \'1970-01-01\' AS INTEGER) AS "{name}"')
        elif t == "BLOB":
            exprs.append(f'hex("{name}") AS "{name}"')
        else:
            exprs.append(f'"{name}"')
    assert list(rel.columns) == columns, (rel.columns, columns)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df: DataFrame, con, sql: str) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
