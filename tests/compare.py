"""Comparing a Spark result with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ("locations", "api_responses", "poll_calls", "topic_messages", "wind_history", "wind_cells", "alert_outbox")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return ("null",)
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is pd.NA or v is pd.NaT:
        return ("null",)
    return ("str", str(v))


def rows_of(pdf: pd.DataFrame, columns) -> Counter:
    values = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in values.itertuples(index=False, name=None))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def diff(spark_df, sql: str, data_dir: str, limit: int = 5):
    """(only in Spark, only in DuckDB) as small lists; both empty when the results agree."""
    columns = spark_df.columns
    ours = rows_of(spark_rows(spark_df), columns)
    theirs_pdf = duckdb_result(sql, data_dir)
    assert list(theirs_pdf.columns) == list(columns), (list(theirs_pdf.columns), columns)
    theirs = rows_of(theirs_pdf, columns)
    return list((ours - theirs).items())[:limit], list((theirs - ours).items())[:limit], sum(ours.values())
