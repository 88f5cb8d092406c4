"""How run dates are chosen, reloads that leave nothing, and exact values. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import raw_frame, staged_frame, staged_row
from shelfwatch.operators.facts import load_fact_day, read_fact
from shelfwatch.operators.forecast import product_sales_forecast
from shelfwatch.operators.reports import weighted_avg_price
from shelfwatch.plans.daily import run_daily_range
from shelfwatch.plans.warehouse import by_run_date, run_date_range, staged_rows
from shelfwatch.sources.store import TableStore


def listing(day: str, counter: int = 1, product: int = 1) -> dict:
    return {"id": product, "seller_id": 1, "price": 10, "quantity_sold": str(counter), "extracted_at": day,
            "source_file": f"products_{day}.parquet", "landed_at": dt.datetime.strptime(day, "%Y%m%d")}


def test_any_landed_date_is_read_without_a_shuffle(spark):
    raw = raw_frame(spark, [listing("20260301"), listing("20270105"), listing("20310709")])
    runs = by_run_date(staged_rows(raw))
    assert {r["run_date"].year for r in runs.collect()} == {2026, 2027, 2031}
    assert run_date_range(raw) == (dt.date(2026, 3, 1), dt.date(2031, 7, 9))
    assert "Exchange" not in runs._jdf.queryExecution().executedPlan().toString()


def test_reload_without_priced_rows_empties_the_day(spark, scratch):
    store, day = TableStore(spark, scratch), dt.date(2024, 1, 2)
    for d in (dt.date(2024, 1, 1), day):
        load_fact_day(store, staged_frame(spark, [staged_row(1, d, 10, 5)]), d)
    load_fact_day(store, staged_frame(spark, [staged_row(1, day, 0, 5)]), day)
    assert [r["date_id"] for r in read_fact(store).collect()] == [20240101]


def test_same_date_twice_in_one_range(spark, scratch):
    raw = raw_frame(spark, [listing("20260301", 1), listing("20260302", 4)])
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 2)]
    found = run_daily_range(spark, TableStore(spark, scratch), raw, days).collect()
    assert [(r["fact_rows"], r["units"]) for r in found] == [(1, 0), (1, 3), (1, 3)]


@pytest.mark.parametrize("revenue, units, price", [
    (92233720368547757, 10, 9223372036854775), (-7, 2, -3), (7, 0, None), (30000000000000001, 3, 10000000000000000)])
def test_average_price_is_exact(spark, revenue, units, price):
    df = spark.createDataFrame([(revenue, units)], "r long, u long")
    assert df.select(weighted_avg_price(F.col("r"), F.col("u"))).first()[0] == price


def test_forecast_keeps_the_date_of_products_long_unseen(spark, scratch):
    store = TableStore(spark, scratch)
    load_fact_day(store, staged_frame(spark, [staged_row(1, dt.date(2024, 1, 1), 10, 5)]), dt.date(2024, 1, 1))
    found = product_sales_forecast(read_fact(store), dt.date(2024, 3, 1)).collect()
    assert {(r["last_seen_date"], r["forecast_units"]) for r in found} == {(dt.date(2024, 1, 1), 0.0)}
