"""Stored tables that reports share, day-by-day loads, late pages and split files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from rows import raw_frame, staged_frame, staged_row
from shelfwatch.operators.facts import load_fact_file
from shelfwatch.plans import jobs
from shelfwatch.plans.daily import REJECTS_TABLE, run_daily
from shelfwatch.schemas import FACT_SCHEMA, LEGACY_SCHEMA
from shelfwatch.sources.store import TableStore


def listing(day: str, counter: int, product: int | None = 1) -> dict:
    return {"id": product, "seller_id": 1, "price": 10, "quantity_sold": str(counter), "extracted_at": day,
            "source_file": f"products_{day}.parquet", "landed_at": dt.datetime.strptime(day, "%Y%m%d")}


def increments(fact) -> list[tuple]:
    return sorted((r["date_id"], r["product_id"], r["estimated_sold_increment"]) for r in fact.collect())


def test_reports_share_stored_tables_until_files_change(spark, scratch):
    path = f"{scratch}/raw_listings.parquet"
    raw_frame(spark, [listing("20260301", 1), listing("20260302", 4)]).write.parquet(path)
    first = jobs.observed_products_job(spark, scratch).inputFiles()
    assert first and all("/warehouse-" in f for f in first)
    assert jobs.observed_products_job(spark, scratch).inputFiles() == first
    raw_frame(spark, [listing("20270101", 9)]).write.mode("append").parquet(path)
    assert jobs.observed_products_job(spark, scratch).count() == 3


def test_days_are_appended_in_order(spark, scratch):
    raw_frame(spark, [listing("20260301", 5), listing("20260302", 7), listing("20260410", 9)]).write.parquet(
        f"{scratch}/raw_listings.parquet")
    fact = jobs.fact_snapshot_incremental_job(spark, scratch)
    assert increments(fact) == [(20260301, 1, 0), (20260302, 1, 2), (20260410, 1, 0)]  # the last is past the lookback
    assert len(fact.select("loaded_at").distinct().collect()) == 3


def test_backfill_gives_the_first_current_day_a_history(spark, scratch):
    raw_frame(spark, [listing("20260301", 5)]).write.parquet(f"{scratch}/raw_listings.parquet")
    old = {"id": 1, "seller_id": 1.0, "price": 10.0, "quantity_sold": 2, "extracted_at": "20260228",
           "source_file": "products_20260228.parquet"}
    cast = {f.name: f.dataType for f in LEGACY_SCHEMA.fields}
    legacy = spark.createDataFrame([(1,)], "one int").selectExpr(
        *[f"CAST({old[n]!r} AS {t.simpleString()}) AS {n}" if n in old else f"CAST(NULL AS {t.simpleString()}) AS {n}"
          for n, t in cast.items()])
    legacy.write.parquet(f"{scratch}/legacy_listings.parquet")
    assert increments(jobs.backfill_legacy_days_job(spark, scratch)) == [(20260228, 1, 0), (20260301, 1, 3)]


def test_daily_run_keeps_rejected_rows(spark, scratch):
    store = TableStore(spark, scratch)
    for rows in ([listing("20260301", 1), listing("20260301", 1, None)],) * 2:
        run_daily(spark, store, raw_frame(spark, rows), "2026-03-01", raise_on_failure=False)
    kept = spark.read.parquet(store.path(REJECTS_TABLE)).collect()
    assert [(r["reason"], r["run_date"]) for r in kept] == [("missing_product_id", dt.date(2026, 3, 1))]


def test_a_file_in_two_parts_keeps_both(spark, scratch):
    store, day = TableStore(spark, scratch), dt.date(2026, 3, 1)
    first, second = staged_row(1, day, 10, 5), staged_row(2, day, 10, 5)
    load_fact_file(store, staged_frame(spark, [first]), day, "a.parquet", 0, "t")
    for _ in range(2):  # the second time as after a restart
        load_fact_file(store, staged_frame(spark, [first, second]), day, "a.parquet", 1, "t")
    assert increments(store.read_partitioned("t", FACT_SCHEMA)) == [(20260301, 1, 0), (20260301, 2, 0)]
