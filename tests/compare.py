"""Helpers to compare a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_over(data_dir: str, tables=("raw_listings", "legacy_listings", "listing_pages", "category_edges")):
    """A DuckDB connection with the input tables registered as views under their names."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    """Rows only on one side (empty lists when the multisets agree)."""
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def shuffles_of(df) -> list[str]:
    """The shuffles that a frame's plan holds, without those of its scalar subqueries."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and not line.lstrip().startswith(":")]
