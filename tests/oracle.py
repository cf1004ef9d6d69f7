"""Run a reference SQL statement in DuckDB and compare rows with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["dwc_event", "dwc_occurrence", "dwc_measurement", "site_alias",
          "site_history", "site_habitat", "habitat_label"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits=12):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, digits=12) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in row) for row in df.collect()]


def sql_rows(con, sql: str, digits=12) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, digits) for x in row) for row in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5, digits: int = 12) -> str | None:
    """None when both sides hold the same rows and columns, else a report."""
    cols, expected = sql_rows(con, sql, digits)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = spark_rows(spark_df, digits)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows spark={len(got)} sql={len(expected)}\n only spark: {only_spark}\n"
            f" only sql: {only_sql}")
