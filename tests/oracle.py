"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, base: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((tuple(normalize(v) for v in r) for r in s_rows), key=repr)
    d = sorted((tuple(normalize(v) for v in r) for r in d_rows), key=repr)
    missing = [r for r in d if r not in s]
    extra = [r for r in s if r not in d]
    assert len(s) == len(d) and not missing and not extra, (
        f"{len(s)} spark rows vs {len(d)} duckdb rows; "
        f"missing {missing[:3]} extra {extra[:3]}"
    )
