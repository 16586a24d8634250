"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "match_details", "ladder_entries", "leaderboards", "player_documents",
    "match_histories", "match_responses", "collection_jobs",
]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        import datetime as _dt
        return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(value, Decimal):
            return round(float(value), 9)
    except ImportError:
        pass
    if value is pd.NaT:
        return None
    return value


def normalised_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for record in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in record))
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 1e-9) -> int:
    left = spark_rows(spark_df)
    right = duckdb_rows(tables_dir, sql)
    columns = list(spark_df.columns)
    assert list(right.columns) == columns, (list(right.columns), columns)
    a = normalised_rows(left, columns)
    b = normalised_rows(right, columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
    return len(a)
