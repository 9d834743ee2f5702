"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def norm(value, digits: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = sql_rows(con, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
