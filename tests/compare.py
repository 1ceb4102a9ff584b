"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, Row


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", decimal.Decimal(f"{value:.9g}").normalize())
    if isinstance(value, int):
        return ("num", decimal.Decimal(value).normalize())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def assert_same(df: DataFrame, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = spark_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"\n spark: {a}\n duck:  {e}"
