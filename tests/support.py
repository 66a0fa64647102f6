"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_TABLES = ("yellow_trips", "green_trips", "yellow_late", "taxi_zones")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class SqlResult:
    """Column names and rows of a DuckDB query, nulls kept apart from NaN."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(sql: str, folder: str) -> SqlResult:
    """Run SQL in DuckDB with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return SqlResult(columns, cur.fetchall())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            v = f"{v:.6g}"
        out.append((v is None, str(v)))
    return tuple(out)


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows(tuple(r) for r in df.collect())


def same_value(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, expected: SqlResult) -> None:
    """Same column names in order and the same multiset of rows (floats to 1e-9 relative)."""
    cols, got = spark_rows(df)
    exp_cols, exp = expected.columns, _rows(expected.rows)
    assert cols == exp_cols, (cols, exp_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert same_value(a, b), (a, b)
