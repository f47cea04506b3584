"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from emporium.sources.tables import RAW_TABLES


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _number(v):
    """A number as it is, NaN as NULL."""
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def assert_same_rows(spark_df, columns: list[str], rows: list[tuple]) -> None:
    """Rows are paired by their other columns first, so that rounding never decides
    which rows or values are compared."""
    assert spark_df.columns == columns
    inexact = [isinstance(f.dataType, (DoubleType, FloatType, DecimalType)) for f in spark_df.schema.fields]

    def paired(rows):
        rows = [tuple(_number(v) if i else _norm(v) for v, i in zip(r, inexact)) for r in rows]
        return sorted(rows, key=lambda r: (
            [(v is None, "" if i else str(v)) for v, i in zip(r, inexact)],
            [round(v, 6) for v, i in zip(r, inexact) if i and v is not None]))

    got, want = paired(spark_df.collect()), paired(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b, i in zip(g, w, inexact):
            if i and a is not None and b is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
