"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        s = str(pd.Timestamp(v))[:19]
        return s[:10] if s.endswith("00:00:00") else s
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(frame: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in frame.astype(object).itertuples(index=False))


def assert_same_rows(spark_frame: pd.DataFrame, duck: pd.DataFrame) -> None:
    assert list(spark_frame.columns) == list(duck.columns)
    a, b = rows(spark_frame), rows(duck)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
