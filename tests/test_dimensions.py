"""Dimensions: calendar golden case, type-1 upserts, latest-snapshot attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import staged_frame, staged_row
from shelfwatch.operators import dimensions as D
from shelfwatch.sources.store import TableStore, sync_columns


def test_calendar(spark):
    cal = D.dim_date(spark)
    assert cal.count() == 4018
    row = cal.where(F.col("date_id") == 20260606).first()
    assert (row.full_date, row.quarter, row.day_of_week, row.month_name, row.is_weekend) == \
        (dt.date(2026, 6, 6), 2, "Saturday", "June", True)


def test_upsert_keeps_absent_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    out = store.upsert("t", spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    again = store.upsert("t", spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_latest_snapshot_wins(spark):
    rows = [staged_row(1, dt.date(2024, 1, 1), 10, 1, name="old"),
            staged_row(1, dt.date(2024, 1, 2), 10, 1, name="new"),
            staged_row(2, dt.date(2024, 1, 2), 10, 1, name="x", seller_id=7, seller_name="low id"),
            staged_row(3, dt.date(2024, 1, 2), 10, 1, name="y", seller_id=7, seller_name="high id")]
    staged = staged_frame(spark, rows)
    assert D.dim_product(staged).where("product_id = 1").first().name == "new"
    assert D.dim_seller(staged).where("seller_id = 7").first().seller_name == "low id"


def test_brand_rows_are_not_merged_by_name(spark):
    rows = [staged_row(1, dt.date(2024, 1, 1), 10, 1, brand_id=5, brand_name="Acme"),
            staged_row(2, dt.date(2024, 1, 1), 10, 1, brand_id=-99, brand_name="Acme")]
    assert D.dim_brand(staged_frame(spark, rows)).count() == 2


def test_sync_columns(spark):
    old = spark.createDataFrame([(1, "1", "gone")], "k long, v string, extra string")
    new_schema = spark.createDataFrame([], "k long, v int, added boolean").schema
    out = sync_columns(old, new_schema)
    assert out.schema == new_schema
    assert tuple(out.first()) == (1, 1, None)
